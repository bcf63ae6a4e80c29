"""Input-quality jobs: table profiles and the load step that writes clean copies of the logs and
quarantines rows with missing fields, unknown actions or repeated delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_ACTIONS = ["view", "like"]


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, Spark type and non-null count per column: ``(table_name, column_name,
    spark_type, rows, non_null)``, from a single aggregation pass over the table."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("spark_type"),
                                 F.col(f"_nn_{i}").alias("non_null")) for i, f in enumerate(fields)])
    return counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                         F.explode(entries).alias("c")).select(
        "table_name", "c.column_name", "c.spark_type", "rows", "c.non_null")


def classify(df: DataFrame, required: list[str], action: str | None) -> DataFrame:
    """Every distinct row with its multiplicity split into outcomes: ``(*columns, outcome, n)``.

    'null_field' if a required field is null; else 'bad_action' if ``action`` is given and its
    value is not exactly a known action; else of ``k`` identical valid rows one is 'clean' and
    ``k - 1`` are 'duplicate'. Identical rows are grouped in one aggregation (copies combine
    map-side), so the table is shuffled once."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    bad = ~F.coalesce(F.col(action).isin(*KNOWN_ACTIONS), F.lit(False)) if action else F.lit(False)
    invalid = F.when(missing, F.lit("null_field")).when(bad, F.lit("bad_action"))
    parts = F.when(invalid.isNotNull(), F.array(F.struct(invalid.alias("outcome"), F.col("_k").alias("n")))).otherwise(
        F.filter(F.array(F.struct(F.lit("clean").alias("outcome"), F.lit(1).cast("long").alias("n")),
                         F.struct(F.lit("duplicate").alias("outcome"), (F.col("_k") - 1).alias("n"))),
                 lambda p: p["n"] > 0))
    return grouped.select(*cols, F.explode(parts).alias("_o")).select(*cols, "_o.outcome", "_o.n")


def expand_rows(classified: DataFrame) -> DataFrame:
    """Back to one row per stored row: each classified row repeated ``n`` times."""
    cols = [c for c in classified.columns if c not in ("n",)]
    return classified.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("n")))).select(*cols)
