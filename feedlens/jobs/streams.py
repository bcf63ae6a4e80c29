"""Streaming jobs over both logs read as file streams: quarter-hour metrics, streaming alerts
and the continuously rebuilt daily report.

Each job runs its query with ``availableNow``: it processes everything that has arrived since
its last checkpoint and stops, so a scheduler can run it at any interval (a long-running
deployment uses a processing-time trigger instead). Progress, state and outputs live under the
shared folder; restarting resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.calendar import FIRST_DAY, LAST_DAY
from feedlens.jobs.common import output_location
from feedlens.session import materialize
from feedlens.sinks import report_table
from feedlens.sinks.outbox import read_outbox
from feedlens.sources.tables import read_stream
from feedlens.streaming import buckets as B
from feedlens.streaming import daily_report as D
from feedlens.streaming import outages as O

LATENESS = "2 days"


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _series_queries(spark, data_dir, base, on_batch, minutes, lateness, max_files, exact_users=True):
    feed_s = read_stream(spark, data_dir, "feed_actions", max_files)
    msg_s = read_stream(spark, data_dir, "message_actions", max_files)
    for name, stream in B.bucket_streams(feed_s, msg_s, minutes, lateness, exact_users).items():
        _run(stream.writeStream.outputMode("update").foreachBatch(on_batch), f"{base}/checkpoints/{name}")


def stream_bucket_metrics(spark: SparkSession, data_dir: str, minutes: int = 15, lateness: str = LATENESS,
                          location: str | None = None, max_files_per_trigger: int | None = None,
                          exact_users: bool = True) -> DataFrame:
    """The six quarter-hour metrics computed incrementally from both logs read as streams;
    returns the stored ``(metric, ts, value)`` series. ``exact_users=False`` keeps a sketch
    of each bucket's users in the streaming state instead of the users."""
    base = output_location(spark, data_dir, "stream_buckets", location)
    series = f"{base}/series"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        B.upsert_series(batch.sparkSession, series, batch)

    _series_queries(spark, data_dir, base, on_batch, minutes, lateness, max_files_per_trigger, exact_users)
    return B.read_series(spark, series)


def metric_alert_stream(spark: SparkSession, data_dir: str, minutes: int = 15, lateness: str = LATENESS,
                        location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming alerts: each closed bucket of the six metrics is checked against its causal IQR
    band from the stored bucket history, and alerts are kept in an outbox keyed by (kind, ts,
    metric). Returns the alerts as ``(metric, ts, value, low, up)``."""
    base = output_location(spark, data_dir, "stream_alerts", location)
    series, outbox = f"{base}/series", f"{base}/outbox"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        changed = materialize(batch.select("metric", "ts"))
        if changed.isEmpty():
            return
        B.upsert_series(s, series, batch)
        B.check_and_deliver(s, series, outbox, changed)

    _series_queries(spark, data_dir, base, on_batch, minutes, lateness, max_files_per_trigger)
    bands = B.backtest_series(B.read_series(spark, series)).select("metric", "ts", "low", "up")
    alerts = read_outbox(spark, outbox).where(F.col("kind") == "alert")
    return alerts.join(bands, ["metric", "ts"], "left").select("metric", "ts", "value", "low", "up")


def outage_alert_stream(spark: SparkSession, data_dir: str, start=FIRST_DAY, minutes: int = 15, lateness: str = LATENESS,
                        location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming outage alerts: when one log stops delivering, its silent quarter-hour buckets are judged as soon as the other log
    moves on. The outbox is keyed by (kind 'outage', ts, metric); late rows add, change or withdraw alerts. Returns the alerts as ``(metric, ts, low, up)``."""
    base = output_location(spark, data_dir, "stream_outages", location)
    series, outbox = f"{base}/series", f"{base}/outbox"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = materialize(batch)
        if rows.isEmpty():
            return
        B.upsert_series(s, series, rows)
        O.deliver_outages(s, series, outbox, rows, start, minutes)

    _series_queries(spark, data_dir, base, on_batch, minutes, lateness, max_files_per_trigger)
    stored = B.read_series(spark, series)
    clock = stored.agg(F.max("ts")).first()[0]
    alerts = read_outbox(spark, outbox).where(F.col("kind") == O.KIND).select("metric", "ts")
    if clock is None:
        return alerts.select("metric", "ts", F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("up"))
    return O.judge_silent(stored, start, clock, minutes=minutes).join(alerts, ["metric", "ts"]).select("metric", "ts", "low", "up")


def stream_daily_report(spark: SparkSession, data_dir: str, start=FIRST_DAY, end=LAST_DAY,
                        location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily gender, age and OS report kept current from both logs read as streams; a day is
    rewritten whenever rows for it arrive. Returns the report rows of ``start..end``."""
    base = output_location(spark, data_dir, "stream_report", location)
    report = f"{base}/report"
    report_table.create_report_table(spark, report)
    stream = D.unify(read_stream(spark, data_dir, "feed_actions", max_files_per_trigger),
                     read_stream(spark, data_dir, "message_actions", max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        D.write_partials(batch, base, batch_id)
        D.rebuild_days(s, base, report, D.days_of_batch(s, base, batch_id))

    _run(stream.writeStream.foreachBatch(on_batch), f"{base}/checkpoints/report")
    return (report_table.read_report(spark, report)
            .where(F.col("event_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))))
