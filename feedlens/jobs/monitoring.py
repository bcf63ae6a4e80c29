"""Quarter-hour monitoring jobs: bucket metrics, bands, anomaly flags, alert delivery, backtests
and outage gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.calendar import ALERT_REPLAY_CUT, BUCKET_MINUTES, FIRST_DAY, LAST_DAY, MONITOR_AS_OF
from feedlens.jobs.common import feed_log, logs, message_log, output_location
from feedlens.plans import monitoring as M
from feedlens.session import materialize
from feedlens.session import fresh_run_id, job_dir
from feedlens.sinks import outbox as outbox_sink


def feed_bucket_metrics(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF,
                        minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Feed users, views, likes and CTR per closed bucket since yesterday's midnight."""
    feed = feed_log(spark, data_dir)
    start, end = M.monitoring_window(as_of, minutes)
    return M.feed_bucket_metrics(feed, start, end, minutes)


FEED_BUCKET_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, CAST(time_bucket(INTERVAL 15 MINUTE, time) AS DATE) AS event_date,
       strftime(time_bucket(INTERVAL 15 MINUTE, time), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
       CAST(count_if(action = 'view') AS BIGINT) AS views, CAST(count_if(action = 'like') AS BIGINT) AS likes,
       round_even(count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) * 10000, 0) / 10000 AS ctr
FROM feed_actions WHERE time >= TIMESTAMP '2026-04-25 00:00:00' AND time < TIMESTAMP '2026-04-26 12:00:00'
GROUP BY 1, 2, 3
"""


def message_bucket_metrics(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF,
                           minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Messenger senders and messages per closed bucket since yesterday's midnight."""
    messages = message_log(spark, data_dir)
    start, end = M.monitoring_window(as_of, minutes)
    return M.message_bucket_metrics(messages, start, end, minutes)


MESSAGE_BUCKET_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, CAST(time_bucket(INTERVAL 15 MINUTE, time) AS DATE) AS event_date,
       strftime(time_bucket(INTERVAL 15 MINUTE, time), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS num_users, CAST(count(receiver_id) AS BIGINT) AS num_messages
FROM message_actions WHERE time >= TIMESTAMP '2026-04-25 00:00:00' AND time < TIMESTAMP '2026-04-26 12:00:00'
GROUP BY 1, 2, 3
"""


def _window_series(spark, data_dir, as_of, minutes):
    feed, messages = logs(spark, data_dir)
    start, end = M.monitoring_window(as_of, minutes)
    return M.series_between(feed, messages, start, end, minutes)


def iqr_bands(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF,
              minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Rolling interquartile bands of the six quarter-hour metrics, centred for display."""
    banded = M.bands(_window_series(spark, data_dir, as_of, minutes))
    return banded.select("metric", "ts", "value", "q25", "q75", "iqr", "low", "up")


def latest_anomalies(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF,
                     minutes: int = BUCKET_MINUTES) -> DataFrame:
    """For each metric, whether its newest bucket lies strictly outside its band."""
    return M.latest_anomalies(M.bands(_window_series(spark, data_dir, as_of, minutes)))


def metric_alert_job(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF,
                     minutes: int = BUCKET_MINUTES, outbox_location: str | None = None) -> DataFrame:
    """Quarter-hour alert job: flags each metric whose newest bucket leaves its band and writes
    one outbox row (kind 'alert', ts, metric) per flagged metric; a rerun for the same bucket
    replaces, never duplicates, its alert."""
    series = materialize(_window_series(spark, data_dir, as_of, minutes))
    latest = M.latest_anomalies(M.bands(series))
    prev = M.newest_per_metric(M.with_previous(series)).select("metric", "previous")
    result = materialize(latest.join(prev, "metric", "left")
                         .select("metric", "ts", "value", "low", "up", "is_alert",
                                 M.deviation_pct().alias("deviation_pct")))
    alerts = result.where("is_alert").select(
        F.lit("alert").alias("kind"), "ts", "metric", "value", M.alert_text().alias("text"))
    outbox_sink.merge_outbox(spark, output_location(spark, data_dir, "outbox", outbox_location), alerts)
    return result


def outage_alert_job(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF,
                     minutes: int = BUCKET_MINUTES, outbox_location: str | None = None) -> DataFrame:
    """Quarter-hour alert job that also judges buckets in which a log has no rows, so a log that stops delivering raises an
    alert instead of having an old bucket judged again. Returns every closed bucket since yesterday's midnight; alerts of the newest
    one are delivered (kind 'alert', ts, metric), and a rerun replaces them."""
    start, end = M.monitoring_window(as_of, minutes)
    result = materialize(M.silent_backtest(M.with_silent_buckets(_window_series(spark, data_dir, as_of, minutes), start, end, minutes)))
    newest = result.where(F.col("is_alert") & (F.col("ts") == F.lit(str(end - dt.timedelta(minutes=minutes))).cast("timestamp_ntz")))
    text = F.format_string("Metric %s at %s is %s%s, outside its band [%s, %s]", F.col("metric"), F.date_format("ts", "yyyy-MM-dd HH:mm"),
                           F.format_number("value", 2), F.when(F.col("silent"), " (no rows at all)").otherwise(""),
                           F.format_number("low", 2), F.format_number("up", 2))
    alerts = newest.select(F.lit("alert").alias("kind"), "ts", "metric", "value", text.alias("text"))
    outbox_sink.merge_outbox(spark, output_location(spark, data_dir, "outbox", outbox_location), alerts)
    return result


def _full_series(spark, data_dir, minutes, end=None):
    feed, messages = logs(spark, data_dir)
    return M.series_between(feed, messages, None, end, minutes)


def anomaly_backtest(spark: SparkSession, data_dir: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Causal IQR band check of every quarter-hour bucket of the whole history."""
    return M.backtest(_full_series(spark, data_dir, minutes))


def alert_messages(spark: SparkSession, data_dir: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Alert rows for every bucket the causal check flags, with deviation and message."""
    return M.alert_messages(_full_series(spark, data_dir, minutes))


def alert_breakdown(spark: SparkSession, data_dir: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """For every alert, which operating systems, acquisition sources and countries moved the metric."""
    return M.alert_breakdown(*logs(spark, data_dir), minutes)


def alert_outbox_merge(spark: SparkSession, data_dir: str, cut=ALERT_REPLAY_CUT,
                       minutes: int = BUCKET_MINUTES, outbox_location: str | None = None) -> DataFrame:
    """Replay the alert history in two overlapping runs (logs cut before ``cut``, then whole) and
    merge both, in order, into an empty outbox keyed by (kind, ts, metric). Returns the outbox."""
    location = outbox_location or job_dir(spark, "alert_replay", fresh_run_id())
    for end in [cut, None]:
        flagged = M.backtest(_full_series(spark, data_dir, minutes, end)).where("is_alert")
        rows = flagged.select(F.lit("alert").alias("kind"), "ts", "metric", "value", F.format_string(
            "Metric %s at %s is %s, outside its band [%s, %s]", F.col("metric"),
            F.date_format("ts", "yyyy-MM-dd HH:mm"), F.format_number("value", 2),
            F.format_number("low", 2), F.format_number("up", 2)).alias("text"))
        outbox_sink.merge_outbox(spark, location, rows)
    return outbox_sink.read_outbox(spark, location)


def bucket_gap_report(spark: SparkSession, data_dir: str, start=FIRST_DAY, end=LAST_DAY,
                      minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Quarter-hour buckets from ``start`` 00:00 through the last bucket of ``end`` in which a log
    has no rows at all."""
    feed, messages = logs(spark, data_dir)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return M.bucket_gaps(feed, "feed", lo, hi, minutes).unionByName(
        M.bucket_gaps(messages, "message", lo, hi, minutes))


BUCKET_GAP_REPORT_SQL = """
WITH grid AS (SELECT TIMESTAMP '2026-03-02 00:00:00' + i * INTERVAL 15 MINUTE AS ts FROM range(5376) t(i))
SELECT 'feed' AS log, ts FROM grid
WHERE ts NOT IN (SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, time) FROM feed_actions)
UNION ALL
SELECT 'message', ts FROM grid
WHERE ts NOT IN (SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, time) FROM message_actions)
"""


def _bucket_sql(where: str) -> str:
    return f"""fb AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users_feed,
              count_if(action = 'view') AS views, count_if(action = 'like') AS likes,
              round_even(count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) * 10000, 0) / 10000 AS ctr
       FROM feed_actions {where} GROUP BY 1),
mb AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS num_users,
              count(receiver_id) AS num_messages FROM message_actions {where} GROUP BY 1)"""


_SERIES_SQL = """s AS (SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM fb
      UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM fb
      UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM fb
      UNION ALL SELECT 'ctr', ts, ctr FROM fb
      UNION ALL SELECT 'num_users', ts, CAST(num_users AS DOUBLE) FROM mb
      UNION ALL SELECT 'num_messages', ts, CAST(num_messages AS DOUBLE) FROM mb)"""

# Every bucket of the grid ``g``, with 0 where the log is silent.
_FILLED_SQL = """s AS (SELECT 'users_feed' AS metric, g.ts, fb.ts IS NULL AS silent, CAST(coalesce(users_feed, 0) AS DOUBLE) AS value FROM g LEFT JOIN fb ON fb.ts = g.ts
      UNION ALL SELECT 'views', g.ts, fb.ts IS NULL, CAST(coalesce(views, 0) AS DOUBLE) FROM g LEFT JOIN fb ON fb.ts = g.ts
      UNION ALL SELECT 'likes', g.ts, fb.ts IS NULL, CAST(coalesce(likes, 0) AS DOUBLE) FROM g LEFT JOIN fb ON fb.ts = g.ts
      UNION ALL SELECT 'ctr', g.ts, fb.ts IS NULL, ctr FROM g LEFT JOIN fb ON fb.ts = g.ts
      UNION ALL SELECT 'num_users', g.ts, mb.ts IS NULL, CAST(coalesce(num_users, 0) AS DOUBLE) FROM g LEFT JOIN mb ON mb.ts = g.ts
      UNION ALL SELECT 'num_messages', g.ts, mb.ts IS NULL, CAST(coalesce(num_messages, 0) AS DOUBLE) FROM g LEFT JOIN mb ON mb.ts = g.ts)"""

_QUARTILES_SQL = """
q AS (SELECT *,
             CASE WHEN count(value) OVER w4 = 4 THEN quantile_cont(value, 0.25) OVER w4 END AS q25,
             CASE WHEN count(value) OVER w4 = 4 THEN quantile_cont(value, 0.75) OVER w4 END AS q75
      FROM s WINDOW w4 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)),
b AS (SELECT *, q75 - q25 AS iqr, q25 - 5 * (q75 - q25) AS raw_low, q75 + 5 * (q75 - q25) AS raw_up FROM q)"""


def _series_sql(where: str) -> str:
    return f"{_bucket_sql(where)},\n{_SERIES_SQL},{_QUARTILES_SQL}"


_WINDOW_WHERE = "WHERE time >= TIMESTAMP '2026-04-25 00:00:00' AND time < TIMESTAMP '2026-04-26 12:00:00'"

IQR_BANDS_SQL = "WITH " + _series_sql(_WINDOW_WHERE) + """
SELECT metric, ts, value, q25, q75, iqr, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up
FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
"""

LATEST_ANOMALIES_SQL = "WITH " + _series_sql(_WINDOW_WHERE) + """,
c AS (SELECT metric, ts, value, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up,
             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn
      FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING))
SELECT metric, ts, value, low, up, coalesce(value < low OR value > up, false) AS is_alert FROM c WHERE rn = 1
"""

METRIC_ALERT_JOB_SQL = "WITH " + _series_sql(_WINDOW_WHERE) + """,
c AS (SELECT metric, ts, value, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up,
             lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous,
             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn
      FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING))
SELECT metric, ts, value, low, up, coalesce(value < low OR value > up, false) AS is_alert,
       (1 - value / NULLIF(previous, 0)) * 100 AS deviation_pct FROM c WHERE rn = 1
"""

ANOMALY_BACKTEST_SQL = "WITH " + _series_sql("") + """
SELECT metric, ts, value, low, up, coalesce(value < low OR value > up, false) AS is_alert
FROM (SELECT metric, ts, value, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up
      FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
"""

STREAM_BUCKET_METRICS_SQL = "WITH " + _series_sql("") + "\nSELECT metric, ts, value FROM s"

METRIC_ALERT_STREAM_SQL = "WITH " + _series_sql("") + """,
c AS (SELECT metric, ts, value, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up,
             max(ts) OVER (PARTITION BY metric) AS newest
      FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT metric, ts, value, low, up FROM c WHERE (value < low OR value > up) AND ts < newest
"""

OUTAGE_ALERT_JOB_SQL = "WITH " + _bucket_sql(_WINDOW_WHERE) + """,
g AS (SELECT TIMESTAMP '2026-04-25 00:00:00' + i * INTERVAL 15 MINUTE AS ts FROM range(144) t(i)),
""" + _FILLED_SQL + "," + _QUARTILES_SQL + """
SELECT metric, ts, value, silent, low, up, coalesce(value < low OR value > up, false) AS is_alert
FROM (SELECT metric, ts, value, silent, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up
      FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
"""

OUTAGE_ALERT_STREAM_SQL = "WITH " + _bucket_sql("") + """,
newest AS (SELECT max(ts) AS ts FROM (SELECT ts FROM fb UNION ALL SELECT ts FROM mb)),
g AS (SELECT TIMESTAMP '2026-03-02 00:00:00' + i * INTERVAL 15 MINUTE AS ts FROM range(6000) t(i)
      WHERE TIMESTAMP '2026-03-02 00:00:00' + i * INTERVAL 15 MINUTE < (SELECT ts FROM newest)),
""" + _FILLED_SQL + "," + _QUARTILES_SQL + """
SELECT metric, ts, low, up
FROM (SELECT metric, ts, value, silent, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up
      FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
WHERE silent AND metric <> 'ctr' AND (value < low OR value > up)
"""

ALERT_BREAKDOWN_SQL = "WITH " + _series_sql("") + """,
c AS (SELECT metric, ts, value, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS before, avg(raw_low) OVER w AS low, avg(raw_up) OVER w AS up
      FROM b WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
alerts AS (SELECT metric, ts, before, value > up AS rise FROM c WHERE value < low OR value > up),
f AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, unnest(['os', 'source', 'country']) AS d, unnest([os, source, country]) AS v, user_id, action FROM feed_actions),
m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, unnest(['os', 'source', 'country']) AS d, unnest([os, source, country]) AS v, user_id, receiver_id FROM message_actions),
fs AS (SELECT ts, d, v, count(DISTINCT user_id) AS users, count_if(action = 'view') AS views, count_if(action = 'like') AS likes FROM f GROUP BY ALL),
ms AS (SELECT ts, d, v, count(DISTINCT user_id) AS users, count(receiver_id) AS messages FROM m GROUP BY ALL),
x AS (SELECT 'users_feed' AS metric, ts, d, v, CAST(users AS DOUBLE) AS n FROM fs UNION ALL SELECT 'views', ts, d, v, views FROM fs
      UNION ALL SELECT 'likes', ts, d, v, likes FROM fs
      UNION ALL SELECT 'ctr', ts, d, v, round_even(likes / NULLIF(views, 0) * 10000, 0) / 10000 FROM fs
      UNION ALL SELECT 'num_users', ts, d, v, users FROM ms UNION ALL SELECT 'num_messages', ts, d, v, messages FROM ms),
p AS (SELECT a.metric, a.ts, rise, d, v, max(n) FILTER (x.ts = a.ts) AS value, max(n) FILTER (x.ts = a.before) AS previous
      FROM alerts a JOIN x ON x.metric = a.metric AND x.ts IN (a.ts, a.before) GROUP BY ALL),
z AS (SELECT metric, ts, rise, d, v, CASE WHEN metric = 'ctr' THEN value ELSE coalesce(value, 0) END AS value,
             CASE WHEN metric = 'ctr' THEN previous ELSE coalesce(previous, 0) END AS previous FROM p),
k AS (SELECT *, round_even((value - previous) * 10000, 0) / 10000 AS change FROM z)
SELECT metric, ts, d AS dimension, v AS dimension_value, value, previous, change,
       CAST(row_number() OVER (PARTITION BY metric, ts, d ORDER BY CASE WHEN rise THEN change ELSE -change END DESC NULLS LAST, v) AS INTEGER) AS cause_rank
FROM k
"""
