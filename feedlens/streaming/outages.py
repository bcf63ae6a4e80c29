"""Streaming outage alerts: a bucket in which a log has no rows is judged as soon as either log moves past it.

A stopped log sends no rows that could close its own buckets. So the clock is the newest bucket of both logs together, and each
change to the stored series judges the silent buckets from there up to the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.monitoring import METRICS, as_datetime, silent_backtest, with_silent_buckets
from feedlens.session import materialize
from feedlens.sinks.outbox import merge_outbox, read_outbox
from feedlens.streaming.buckets import read_series

KIND = "outage"
# The ctr of a silent bucket is unknown, so it never alerts.
COUNTS = [m for m in METRICS if m != "ctr"]
# A band comes from the four buckets before, and is smoothed over three.
BAND_BUCKETS = 6


def judge_silent(series: DataFrame, origin, clock, first=None, minutes: int = 15) -> DataFrame:
    """Every bucket of ``[first, clock)`` checked against its causal band: ``metric, ts, value, silent, low, up, is_alert``.

    ``series`` begins at ``origin``; without ``first`` all buckets are judged. Only the buckets that the bands need are read."""
    origin, width = as_datetime(origin), dt.timedelta(minutes=minutes)
    first = max(origin, as_datetime(first)) if first else origin
    start = max(origin, first - BAND_BUCKETS * width)
    rows = series.where(F.col("metric").isin(*COUNTS) & (F.col("ts") >= F.lit(str(start)).cast("timestamp_ntz")))
    judged = silent_backtest(with_silent_buckets(rows, start, clock, minutes, COUNTS))
    return judged.where(F.col("ts") >= F.lit(str(first)).cast("timestamp_ntz"))


def deliver_outages(spark: SparkSession, series_location: str, outbox_location: str, changed: DataFrame, origin, minutes: int = 15) -> None:
    """Judge the silent buckets that a change of the stored series can affect, and keep the outbox by (kind 'outage', ts, metric).

    These begin after the last bucket with rows before the first changed one: the buckets between have only now been closed. Alerts that
    no longer hold are withdrawn. All follows from the stored series and the changed buckets, so a repeated batch changes nothing."""
    series = read_series(spark, series_location)
    first = changed.agg(F.min("ts")).first()[0]
    span = series.agg(F.max("ts").alias("clock"), F.max(F.when(F.col("ts") < F.lit(str(first)).cast("timestamp_ntz"), F.col("ts"))).alias("before")).first()
    judged = materialize(judge_silent(series, origin, span["clock"], span["before"], minutes))
    text = F.format_string("No rows for %s at %s: expected at least %s", F.col("metric"), F.date_format("ts", "yyyy-MM-dd HH:mm"), F.format_number("low", 2))
    alerts = judged.where("silent and is_alert").select(F.lit(KIND).alias("kind"), "ts", "metric", "value", text.alias("text"))
    delivered = read_outbox(spark, outbox_location).where(F.col("kind") == KIND).select("kind", "ts", "metric")
    cleared = delivered.join(judged.where("not (silent and is_alert)").select("ts", "metric"), ["ts", "metric"], "left_semi")
    merge_outbox(spark, outbox_location, alerts, withdrawn=materialize(cleared.select("kind", "ts", "metric")))
