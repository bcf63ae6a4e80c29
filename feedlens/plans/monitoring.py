"""Quarter-hour monitoring: feed and messenger metrics per closed bucket, rolling IQR bands,
anomaly flags, alert rows and outage gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    action_is, event_date, hour_minute, ratio, round_even, time_bucket)
from feedlens.operators.aggregates import time_range
from feedlens.operators.bands import iqr_bands, outside_band
from feedlens.session import materialize

FEED_METRICS = ["users_feed", "views", "likes", "ctr"]
MESSAGE_METRICS = ["num_users", "num_messages"]
METRICS = FEED_METRICS + MESSAGE_METRICS


def as_datetime(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def monitoring_window(as_of, minutes: int = 15) -> tuple[dt.datetime, dt.datetime]:
    """From the midnight before ``as_of``'s date up to, not including, ``as_of``'s open bucket."""
    as_of = as_datetime(as_of)
    midnight = dt.datetime.combine(as_of.date(), dt.time())
    into = (as_of - midnight).seconds // 60 // minutes * minutes
    return midnight - dt.timedelta(days=1), midnight + dt.timedelta(minutes=into)


def _bucketed(df: DataFrame, start, end, minutes: int) -> DataFrame:
    rows = df.where(time_range("time", start, end)) if (start or end) else df
    return rows.withColumn("ts", time_bucket("time", minutes))


def feed_bucket_metrics(feed: DataFrame, start=None, end=None, minutes: int = 15) -> DataFrame:
    """Per bucket with feed rows in ``[start, end)``: ``ts, event_date, hm, users_feed, views,
    likes, ctr`` (ctr to 4 places, half to even)."""
    agg = _bucketed(feed, start, end, minutes).groupBy("ts").agg(
        F.count_distinct("user_id").alias("users_feed"),
        F.count_if(action_is("view")).alias("views"),
        F.count_if(action_is("like")).alias("likes"))
    return agg.select("ts", event_date("ts").alias("event_date"), hour_minute("ts").alias("hm"),
                      "users_feed", "views", "likes",
                      round_even(ratio("likes", "views"), 4).alias("ctr"))


def message_bucket_metrics(messages: DataFrame, start=None, end=None, minutes: int = 15) -> DataFrame:
    """Per bucket with message rows in ``[start, end)``: ``ts, event_date, hm, num_users``
    (distinct senders) and ``num_messages`` (rows with a receiver)."""
    agg = _bucketed(messages, start, end, minutes).groupBy("ts").agg(
        F.count_distinct("user_id").alias("num_users"),
        F.count("receiver_id").alias("num_messages"))
    return agg.select("ts", event_date("ts").alias("event_date"), hour_minute("ts").alias("hm"),
                      "num_users", "num_messages")


def metric_series(feed_buckets: DataFrame, message_buckets: DataFrame) -> DataFrame:
    """The six metrics as one long series ``(metric, ts, value)``."""
    f = feed_buckets.select("ts", *[F.col(m).cast("double").alias(m) for m in FEED_METRICS]).unpivot(
        "ts", FEED_METRICS, "metric", "value")
    m = message_buckets.select("ts", *[F.col(c).cast("double").alias(c) for c in MESSAGE_METRICS]).unpivot(
        "ts", MESSAGE_METRICS, "metric", "value")
    return f.unionByName(m).select("metric", "ts", "value")


def series_between(feed: DataFrame, messages: DataFrame, start=None, end=None,
                   minutes: int = 15) -> DataFrame:
    return metric_series(feed_bucket_metrics(feed, start, end, minutes),
                         message_bucket_metrics(messages, start, end, minutes))


def bands(series: DataFrame, a: float = 5.0, n: int = 4, causal: bool = False) -> DataFrame:
    """``iqr_bands`` of each metric's series ordered by bucket."""
    return iqr_bands(series, "value", "ts", ["metric"], a=a, n=n, causal=causal)


def newest_per_metric(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_previous(series: DataFrame) -> DataFrame:
    """Adds ``previous``: the value of the series' previous existing bucket."""
    w = Window.partitionBy("metric").orderBy("ts")
    return series.withColumn("previous", F.lag("value").over(w))


def deviation_pct(value: Column | str = "value", previous: Column | str = "previous") -> Column:
    """``(1 - value / previous) * 100``: a drop is positive; null without a non-zero previous."""
    return (F.lit(1.0) - ratio(value, previous)) * 100


def latest_anomalies(banded: DataFrame) -> DataFrame:
    """For each metric its newest bucket with ``value, low, up, is_alert``."""
    return newest_per_metric(banded).select(
        "metric", "ts", "value", "low", "up", outside_band().alias("is_alert"))


def backtest(series: DataFrame, a: float = 5.0, n: int = 4) -> DataFrame:
    """Causal band check of every bucket: ``metric, ts, value, low, up, is_alert``."""
    return bands(series, a, n, causal=True).select(
        "metric", "ts", "value", "low", "up", outside_band().alias("is_alert"))


def alert_text(metric: Column | str = "metric", ts: Column | str = "ts",
               value: Column | str = "value", deviation: Column | str = "deviation_pct") -> Column:
    dev = F.when(F.col(deviation).isNull(), F.lit("n/a")).otherwise(
        F.concat(F.format_number(F.col(deviation), 2), F.lit("%")))
    return F.format_string("Metric %s at %s: value %s, deviation from the previous bucket %s",
                           F.col(metric), F.date_format(F.col(ts), "yyyy-MM-dd HH:mm"),
                           F.format_number(F.col(value), 2), dev)


def alert_messages(series: DataFrame, a: float = 5.0, n: int = 4) -> DataFrame:
    """Alert rows for the buckets the causal check flags: value, previous bucket's value,
    deviation and a readable message."""
    checked = backtest(series, a, n)
    prev = with_previous(series).select("metric", "ts", "previous")
    flagged = checked.where("is_alert").join(prev, ["metric", "ts"])
    return flagged.select("metric", "ts", "value", "previous",
                          deviation_pct().alias("deviation_pct")).withColumn("text", alert_text())


CAUSES = ["os", "source", "country"]


def sliced_series(feed: DataFrame, messages: DataFrame, buckets: DataFrame, dimensions: list[str] = CAUSES, minutes: int = 15) -> DataFrame:
    """The six metrics of the given ``buckets`` (``ts``), each from the rows of one OS, source or country alone: ``metric, bucket, of, amount``."""
    def slices(log: DataFrame, *columns: str) -> DataFrame:
        of = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value")) for d in dimensions]))
        rows = log.withColumn("bucket", time_bucket("time", minutes)).join(buckets.select(F.col("ts").alias("bucket")), "bucket", "left_semi")
        return rows.select("bucket", "user_id", *columns, of.alias("of")).groupBy("bucket", "of")

    def long(counts: DataFrame, metrics: dict[str, Column]) -> DataFrame:
        return counts.select("bucket", "of", F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), c.cast("double").alias("amount")) for m, c in metrics.items()])))

    users = F.count_distinct("user_id").alias("users")
    fed = slices(feed, "action").agg(users, F.count_if(action_is("view")).alias("views"), F.count_if(action_is("like")).alias("likes"))
    sent = slices(messages, "receiver_id").agg(users, F.count("receiver_id").alias("messages"))
    return long(fed, {"users_feed": F.col("users"), "views": F.col("views"), "likes": F.col("likes"), "ctr": round_even(ratio("likes", "views"), 4)}).unionByName(
        long(sent, {"num_users": F.col("users"), "num_messages": F.col("messages")}))


def alert_breakdown(feed: DataFrame, messages: DataFrame, minutes: int = 15, a: float = 5.0, n: int = 4) -> DataFrame:
    """For each bucket that the causal check flags, how each OS, source and country has changed since the previous bucket of the series:
    ``metric, ts, dimension, dimension_value, value, previous, change, cause_rank``. Rank 1 moved most in the direction of the alert.

    The logs are read for the series first and then, once more, for the flagged buckets and those before them only. The table of alerts is
    bounded by the number of buckets, whatever the size of the logs."""
    checked = backtest(series_between(feed, messages, minutes=minutes), a, n)
    before = F.lag("ts").over(Window.partitionBy("metric").orderBy("ts"))
    alerts = materialize(checked.withColumn("before", before).where("is_alert").select("metric", "ts", "before", (F.col("value") > F.col("up")).alias("rise")))
    sides = alerts.select("metric", "ts", "rise", F.inline(F.array(
        F.struct(F.col("ts").alias("bucket"), F.lit(True).alias("flagged")), F.struct(F.col("before").alias("bucket"), F.lit(False).alias("flagged")))))
    amounts = sliced_series(feed, messages, sides.select(F.col("bucket").alias("ts")).distinct(), minutes=minutes)
    nothing = F.when(F.col("metric") != "ctr", F.lit(0.0))
    side = lambda flagged: F.coalesce(F.max(F.when(F.col("flagged") == flagged, F.col("amount"))), nothing)
    rows = sides.join(amounts, ["metric", "bucket"]).groupBy("metric", "ts", "rise", "of").agg(side(True).alias("value"), side(False).alias("previous"))
    change = round_even(F.col("value") - F.col("previous"), 4)
    towards = F.when(F.col("rise"), F.col("change")).otherwise(-F.col("change"))
    order = Window.partitionBy("metric", "ts", "of.dimension").orderBy(towards.desc_nulls_last(), "of.dimension_value")
    return rows.withColumn("change", change).select("metric", "ts", "of.dimension", "of.dimension_value", "value", "previous", "change",
                                                    F.row_number().over(order).cast("int").alias("cause_rank"))


def bucket_grid(spark: SparkSession, start, end, minutes: int = 15) -> DataFrame:
    """The start ``ts`` of every bucket of ``[start, end)``, made from the span alone."""
    start, end = as_datetime(start), as_datetime(end)
    n = max(0, int((end - start).total_seconds() // 60 // minutes))
    return spark.range(n).select(
        (F.lit(str(start)).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id") * minutes)).alias("ts"))


def with_silent_buckets(series: DataFrame, start, end, minutes: int = 15, metrics: list[str] = METRICS) -> DataFrame:
    """The series ``(metric, ts, value)`` with every bucket of ``[start, end)``, and whether the metric's log was ``silent`` in it.

    A log without rows in a bucket counts nothing there, and its ctr is unknown. The grid of buckets and metrics is bounded by the
    span, whatever the size of the logs."""
    grid = bucket_grid(series.sparkSession, start, end, minutes).withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))
    seen = series.select("metric", "ts", "value", F.lit(True).alias("seen"))
    silent = F.col("seen").isNull()
    nothing = F.when(silent & (F.col("metric") != "ctr"), F.lit(0.0))
    return grid.join(seen, ["metric", "ts"], "left").select("metric", "ts", F.coalesce("value", nothing).alias("value"), silent.alias("silent"))


def silent_backtest(filled: DataFrame, a: float = 5.0, n: int = 4) -> DataFrame:
    """``backtest`` of a series with its silent buckets: ``metric, ts, value, silent, low, up, is_alert``."""
    return bands(filled, a, n, causal=True).select("metric", "ts", "value", "silent", "low", "up", outside_band().alias("is_alert"))


def bucket_gaps(log: DataFrame, name: str, start, end, minutes: int = 15) -> DataFrame:
    """Buckets of ``[start, end)`` in which ``log`` has no rows: ``(log, ts)``. The bucket grid is
    generated from the span and anti-joined with the distinct buckets that have rows."""
    grid = bucket_grid(log.sparkSession, start, end, minutes)
    seen = log.where(time_range("time", start, end)).select(time_bucket("time", minutes).alias("ts")).distinct()
    return grid.join(seen, "ts", "left_anti").select(F.lit(name).alias("log"), "ts")
