"""Compare a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["feed_actions", "message_actions", "registrations", "tariff_plans", "subscribers", "usage_records",
          "ride_orders", "documents", "labels"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(records, places: int) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in records),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, con, sql: str, places: int = 6, rel: float = 1e-9) -> None:
    """Assert equal column names and equal multisets of rows (doubles to ``places`` decimals,
    or within relative tolerance ``rel`` for values of any magnitude)."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    exp_cols = [d[0] for d in res.description]
    assert got_cols == exp_cols, f"columns {got_cols} != {exp_cols}"
    exp = res.fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    g, e = rows_of(got, places), rows_of(exp, places)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or abs(x - y) <= rel * max(abs(x), abs(y)) or abs(x - y) <= 1.5 * 10 ** -places, (a, b)
            else:
                assert x == y, (a, b)
