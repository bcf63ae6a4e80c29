"""Quarter-hour metrics from both logs read as streams, upserted by bucket into a table, and the
streaming alert job that checks buckets against causal IQR bands from the stored history.

The aggregation runs with an event-time watermark of the allowed lateness, so rows up to that
far behind the newest event still count and older state is dropped. Output is in update mode:
each micro-batch carries the buckets it changed, and ``foreachBatch`` upserts them by key, which
makes a replayed batch harmless. Progress and state live in the checkpoint folder, so a restarted
query neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from feedlens.functions.columns import action_is, ratio, round_even
from feedlens.plans.monitoring import FEED_METRICS, alert_text, backtest, deviation_pct
from feedlens.sinks import keyed_table
from feedlens.sinks.outbox import merge_outbox
from feedlens.session import materialize

SERIES_SCHEMA = StructType([
    StructField("metric", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("value", DoubleType()),
    StructField("family", StringType()),
    StructField("ts_date", DateType()),
])
SERIES_KEY = ["metric", "ts"]


def _event_time(df: DataFrame, lateness: str) -> DataFrame:
    # Watermarks need a zoned timestamp; the session time zone maps it back exactly.
    return df.withColumn("event_time", F.col("time").cast("timestamp")).withWatermark("event_time", lateness)


def _long(df: DataFrame, metrics: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                  for m in metrics]))
    return df.select(F.col("window.start").cast("timestamp_ntz").alias("ts"), stacked.alias("m")).select(
        "m.metric", "ts", "m.value")


def _users(log: DataFrame, width: str, exact: bool, metric: str) -> DataFrame:
    """Distinct users per bucket. Streaming aggregations have no exact distinct count, so each pair of bucket and user is kept once, as a row of
    state of its own, and counted; otherwise a HyperLogLog++ sketch (1% relative error) of fixed size is kept per bucket."""
    rows = log.select(F.window("event_time", width).alias("window"), "user_id")
    if exact:
        counted = rows.dropDuplicates(["window", "user_id"]).groupBy("window").agg(F.count(F.lit(1)).alias(metric))
    else:
        counted = rows.groupBy("window").agg(F.approx_count_distinct("user_id", 0.01).alias(metric))
    return _long(counted, [metric])


def bucket_streams(feed_stream: DataFrame, message_stream: DataFrame, minutes: int = 15,
                   lateness: str = "2 days", exact_users: bool = True) -> dict[str, DataFrame]:
    """Streams of ``(metric, ts, value)`` that together have the six metrics per bucket, by name. No row of their state grows with the
    number of users."""
    width = f"{minutes} minutes"
    feed, messages = _event_time(feed_stream, lateness), _event_time(message_stream, lateness)
    actions = (feed.groupBy(F.window("event_time", width))
               .agg(F.count_if(action_is("view")).alias("views"), F.count_if(action_is("like")).alias("likes"))
               .withColumn("ctr", round_even(ratio("likes", "views"), 4)))
    sent = messages.groupBy(F.window("event_time", width)).agg(F.count("receiver_id").alias("num_messages"))
    return {"feed": _long(actions, ["views", "likes", "ctr"]), "feed_users": _users(feed, width, exact_users, "users_feed"),
            "message": _long(sent, ["num_messages"]), "message_users": _users(messages, width, exact_users, "num_users")}


def backtest_series(series: DataFrame) -> DataFrame:
    return backtest(series)


def upsert_series(spark: SparkSession, location: str, batch: DataFrame) -> None:
    """Upsert a batch of bucket values. The table is partitioned by metric family (feed or
    message) and date, so the feed and message queries never rewrite each other's partitions."""
    family = F.when(F.col("metric").isin(*FEED_METRICS), F.lit("feed")).otherwise(F.lit("message"))
    rows = batch.withColumn("family", family).withColumn("ts_date", F.to_date("ts"))
    keyed_table.upsert(spark, location, rows, SERIES_KEY, ["family", "ts_date"], SERIES_SCHEMA)


def read_series(spark: SparkSession, location: str) -> DataFrame:
    return keyed_table.read_keyed(spark, location, SERIES_SCHEMA).select("metric", "ts", "value")


def check_and_deliver(spark: SparkSession, series_location: str, outbox_location: str,
                      changed: DataFrame, a: float = 5.0, n: int = 4) -> None:
    """Check the closed buckets whose causal band a change can affect and update the outbox.

    A bucket is closed once a later bucket of its series exists. A changed bucket affects its own
    flag and those of the following buckets' bands, and closes the bucket before it. So flags are
    recomputed from the bucket before the first changed one of each series onward. Flagged buckets are upserted into the outbox; buckets
    whose alert later rows cleared are withdrawn. The stored series is bounded by the calendar
    span divided by the bucket width."""
    history = read_series(spark, series_location)
    first = changed.groupBy("metric").agg(F.min("ts").alias("_first"))
    in_order = Window.partitionBy("metric").orderBy("ts")
    neighbours = history.select("metric", "ts", F.lag("value").over(in_order).alias("previous"), F.lead("ts").over(in_order).alias("_next"))
    affected = materialize(
        backtest(history, a, n)
        .join(first, "metric").join(neighbours, ["metric", "ts"])
        .where(F.col("_next") >= F.col("_first")))
    alerts = (affected.where("is_alert")
              .withColumn("deviation_pct", deviation_pct())
              .select(F.lit("alert").alias("kind"), "ts", "metric", "value", alert_text().alias("text")))
    cleared = affected.where(~F.col("is_alert")).select(F.lit("alert").alias("kind"), "ts", "metric")
    merge_outbox(spark, outbox_location, alerts, withdrawn=cleared)
