"""The daily gender, age and OS report kept current from both logs read as streams.

Each micro-batch is reduced to partial aggregates (per user, date and attributes for the feed;
per sender, receiver and date for messages) that are stored under the batch id, so a replayed
batch overwrites its own partials. The days a batch touched are then rebuilt from all partials
of those days and their report partitions replaced. Late rows of any age are counted when they
arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import action_is, event_date
from feedlens.plans.product import ATTRIBUTES, dimension_report, user_activity_daily
from feedlens.sinks import report_table, storage

FEED_PARTS = "feed_partials"
MESSAGE_PARTS = "message_partials"


def unify(feed_stream: DataFrame, message_stream: DataFrame) -> DataFrame:
    """Both logs as one stream with a ``log`` column, so one query and one checkpoint cover them."""
    f = feed_stream.select(F.lit("feed").alias("log"), "user_id", F.lit(None).cast("long").alias("receiver_id"),
                           "action", "time", *ATTRIBUTES)
    m = message_stream.select(F.lit("message").alias("log"), "user_id", "receiver_id",
                              F.lit(None).cast("string").alias("action"), "time", *ATTRIBUTES)
    return f.unionByName(m)


def write_partials(batch: DataFrame, base: str, batch_id: int) -> None:
    rows = batch.withColumn("event_date", event_date("time"))
    feed = (rows.where(F.col("log") == "feed")
            .groupBy("event_date", "user_id", *ATTRIBUTES)
            .agg(F.count_if(action_is("view")).alias("views"), F.count_if(action_is("like")).alias("likes")))
    messages = (rows.where(F.col("log") == "message")
                .groupBy("event_date", "user_id", "receiver_id")
                .agg(F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in ATTRIBUTES]))
    for name, df in [(FEED_PARTS, feed), (MESSAGE_PARTS, messages)]:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "event_date").parquet(f"{base}/{name}"))


def report_from_partials(feed_parts: DataFrame, message_parts: DataFrame) -> DataFrame:
    """The inner-rule daily report from stored partials (same result as from the raw rows)."""
    feed_daily = feed_parts.groupBy("user_id", "event_date", *ATTRIBUTES).agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    pairs = message_parts.groupBy("event_date", "user_id", "receiver_id").agg(
        F.sum("n").alias("n"), *[F.max(c).alias(c) for c in ATTRIBUTES])
    sent = pairs.groupBy("user_id", "event_date").agg(
        F.sum(F.when(F.col("receiver_id").isNotNull(), F.col("n")).otherwise(0)).alias("messages_sent"),
        F.count("receiver_id").alias("users_sent"), *[F.max(c).alias(c) for c in ATTRIBUTES])
    received = (pairs.where(F.col("receiver_id").isNotNull())
                .groupBy(F.col("receiver_id").alias("user_id"), "event_date")
                .agg(F.sum("n").alias("messages_received"), F.count(F.lit(1)).alias("users_received")))
    message_daily = sent.join(received, ["user_id", "event_date"]).select(
        "user_id", "event_date", *ATTRIBUTES, "messages_sent", "users_sent", "messages_received", "users_received")
    return dimension_report(user_activity_daily(feed_daily, message_daily))


FEED_PARTS_SCHEMA = ("event_date date, user_id bigint, gender int, age int, os string, "
                     "views bigint, likes bigint, batch_id bigint")
MESSAGE_PARTS_SCHEMA = ("event_date date, user_id bigint, receiver_id bigint, n bigint, gender int, age int, "
                        "os string, batch_id bigint")


def _parts(spark: SparkSession, location: str, schema: str, days: list) -> DataFrame:
    lits = [F.lit(str(d)).cast("date") for d in days]
    if not storage.exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location).where(F.col("event_date").isin(*lits))


def days_of_batch(spark: SparkSession, base: str, batch_id: int) -> list:
    """The dates a batch touched, read from its partition folders (one small row per day)."""
    days = set()
    for name, schema in [(FEED_PARTS, FEED_PARTS_SCHEMA), (MESSAGE_PARTS, MESSAGE_PARTS_SCHEMA)]:
        location = f"{base}/{name}"
        if storage.exists(spark, location):
            parts = spark.read.schema(schema).parquet(location).where(F.col("batch_id") == batch_id)
            days |= {r.event_date for r in parts.select("event_date").distinct().collect()}
    return sorted(days)


def rebuild_days(spark: SparkSession, base: str, report_location: str, days: list) -> None:
    """Recompute the report of ``days`` from all stored partials and replace their partitions."""
    if not days:
        return
    feed_parts = _parts(spark, f"{base}/{FEED_PARTS}", FEED_PARTS_SCHEMA, days)
    message_parts = _parts(spark, f"{base}/{MESSAGE_PARTS}", MESSAGE_PARTS_SCHEMA, days)
    report_table.replace_days(report_from_partials(feed_parts, message_parts), report_location, days)
