"""Outbox writes that overlap, and merging what old ones have left."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from feedlens.session import fresh_run_id, job_dir
from feedlens.sinks import outbox, storage

TS = dt.datetime(2026, 4, 20, 12)


def rows(spark, values):
    return spark.createDataFrame([("alert", TS, metric, float(v), None) for metric, v in values], outbox.OUTBOX_SCHEMA)


def read(spark, location):
    return sorted((r.metric, r.value) for r in outbox.read_outbox(spark, location).collect())


def test_runs_at_the_same_time_lose_no_row(spark):
    location = job_dir(spark, "test/outbox", fresh_run_id())
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: outbox.merge_outbox(spark, location, rows(spark, [(f"m{k}", k), ("shared", k)])), range(6)))
    found = read(spark, location)
    assert [m for m, _ in found] == [*(f"m{k}" for k in range(6)), "shared"]


def test_settled_outbox_reads_the_same(spark):
    location = job_dir(spark, "test/outbox", fresh_run_id())
    assert read(spark, location) == []
    outbox.merge_outbox(spark, location, rows(spark, [("a", 1), ("b", 1), ("b", 2)]))
    outbox.merge_outbox(spark, location, rows(spark, [("a", 3)]), withdrawn=rows(spark, [("b", 0), ("a", 0)]))
    assert read(spark, location) == [("a", 3.0)]
    outbox.settle_outbox(spark, location, older_than=0)
    assert any(name.endswith("-settled") for name in storage.children(spark, location))
    assert read(spark, location) == [("a", 3.0)]
    outbox.merge_outbox(spark, location, rows(spark, [("b", 4)]))
    assert read(spark, location) == [("a", 3.0), ("b", 4.0)]
