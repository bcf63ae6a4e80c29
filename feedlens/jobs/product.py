"""Product-metric jobs: per-user daily activity, the nightly dimension report and its backfill,
the morning feed and whole-app reports, and their building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.calendar import FIRST_DAY, LAST_DAY, MID_PERIOD_DAY, REPORT_AS_OF
from feedlens.jobs.common import feed_log, logs, message_log, output_location
from feedlens.plans import product as P
from feedlens.session import fresh_run_id, materialize
from feedlens.sinks import outbox as outbox_sink
from feedlens.sinks import report_table, storage

# --- building blocks ---------------------------------------------------------------------


def user_feed_daily(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """Views and likes per user and attributes for one day of the feed log."""
    feed = feed_log(spark, data_dir)
    return P.user_feed_daily(feed, day)


USER_FEED_DAILY_SQL = """
SELECT user_id, CAST(time AS DATE) AS event_date, gender, age, os,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2026-04-26'
GROUP BY ALL
"""


def user_message_daily(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """Messages sent and received and distinct partners per user for one day, keeping users
    who both sent and received."""
    messages = message_log(spark, data_dir)
    return P.user_message_daily(messages, day, how="inner")


USER_MESSAGE_DAILY_SQL = """
WITH m AS (SELECT * FROM message_actions WHERE CAST(time AS DATE) = DATE '2026-04-26'),
sent AS (SELECT user_id, max(gender) AS gender, max(age) AS age, max(os) AS os,
                count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
         FROM m GROUP BY user_id),
recv AS (SELECT receiver_id AS user_id, count(*) AS messages_received,
                count(DISTINCT user_id) AS users_received
         FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id)
SELECT s.user_id, DATE '2026-04-26' AS event_date, gender, age, os,
       CAST(messages_sent AS BIGINT) AS messages_sent, CAST(users_sent AS BIGINT) AS users_sent,
       CAST(messages_received AS BIGINT) AS messages_received,
       CAST(users_received AS BIGINT) AS users_received
FROM sent s JOIN recv r ON s.user_id = r.user_id
"""


def user_activity_daily(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """Per-user feed and message activity for one day side by side, gaps filled with zero."""
    feed, messages = logs(spark, data_dir)
    return P.user_activity_daily(P.user_feed_daily(feed, day),
                                 P.user_message_daily(messages, day, how="inner"))


_ACTIVITY_CTES = """
f AS (SELECT user_id, CAST(time AS DATE) AS event_date, gender, age, os,
             count_if(action = 'view') AS views, count_if(action = 'like') AS likes
      FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
      GROUP BY ALL),
m AS (SELECT *, CAST(time AS DATE) AS event_date FROM message_actions
      WHERE CAST(time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
sent AS (SELECT user_id, event_date, max(gender) AS gender, max(age) AS age, max(os) AS os,
                count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
         FROM m GROUP BY user_id, event_date),
recv AS (SELECT receiver_id AS user_id, event_date, count(*) AS messages_received,
                count(DISTINCT user_id) AS users_received
         FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id, event_date),
md AS (SELECT s.user_id, s.event_date, gender, age, os, messages_sent, users_sent,
              messages_received, users_received
       FROM sent s JOIN recv r ON s.user_id = r.user_id AND s.event_date = r.event_date),
act AS (SELECT coalesce(f.user_id, md.user_id) AS user_id,
               coalesce(f.event_date, md.event_date) AS event_date,
               coalesce(f.gender, md.gender) AS gender, coalesce(f.age, md.age) AS age,
               coalesce(f.os, md.os) AS os,
               CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
               CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
               CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent,
               CAST(coalesce(users_received, 0) AS BIGINT) AS users_received,
               CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent
        FROM f FULL JOIN md ON f.user_id = md.user_id AND f.event_date = md.event_date
             AND f.gender IS NOT DISTINCT FROM md.gender AND f.age IS NOT DISTINCT FROM md.age
             AND f.os IS NOT DISTINCT FROM md.os)"""

USER_ACTIVITY_DAILY_SQL = ("WITH" + _ACTIVITY_CTES.format(start="2026-04-26", end="2026-04-26")
                           + "\nSELECT * FROM act")

_SLICES_SELECT = """
SELECT event_date, dim AS dimension, val AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM (SELECT *, 'gender' AS dim, CAST(gender AS VARCHAR) AS val FROM act
      UNION ALL SELECT *, 'age', CAST(age AS VARCHAR) FROM act
      UNION ALL SELECT *, 'os', os FROM act)
GROUP BY event_date, dim, val"""


def daily_dimension_report(spark: SparkSession, data_dir: str, day=MID_PERIOD_DAY) -> DataFrame:
    """Long report of one day's activity by gender, age and OS, counting every user who sent or
    received messages."""
    feed, messages = logs(spark, data_dir)
    return P.daily_report(feed, messages, day, how="full")


DAILY_DIMENSION_REPORT_SQL = """
WITH f AS (SELECT user_id, CAST(time AS DATE) AS event_date, gender, age, os,
             count_if(action = 'view') AS views, count_if(action = 'like') AS likes
      FROM feed_actions WHERE CAST(time AS DATE) = DATE '2026-03-15' GROUP BY ALL),
fa AS (SELECT user_id, max(gender) AS gender, max(age) AS age, max(os) AS os
       FROM feed_actions WHERE CAST(time AS DATE) = DATE '2026-03-15' GROUP BY user_id),
m AS (SELECT *, CAST(time AS DATE) AS event_date FROM message_actions
      WHERE CAST(time AS DATE) = DATE '2026-03-15'),
sent AS (SELECT user_id, max(gender) AS gender, max(age) AS age, max(os) AS os,
                count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
         FROM m GROUP BY user_id),
recv AS (SELECT receiver_id AS user_id, count(*) AS messages_received,
                count(DISTINCT user_id) AS users_received
         FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id),
md AS (SELECT coalesce(s.user_id, r.user_id) AS user_id, DATE '2026-03-15' AS event_date,
              CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE fa.gender END AS gender,
              CASE WHEN s.user_id IS NOT NULL THEN s.age ELSE fa.age END AS age,
              CASE WHEN s.user_id IS NOT NULL THEN s.os ELSE fa.os END AS os,
              coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
              coalesce(messages_received, 0) AS messages_received,
              coalesce(users_received, 0) AS users_received
       FROM sent s FULL JOIN recv r ON s.user_id = r.user_id
       LEFT JOIN fa ON fa.user_id = coalesce(s.user_id, r.user_id)),
act AS (SELECT coalesce(f.user_id, md.user_id) AS user_id,
               coalesce(f.event_date, md.event_date) AS event_date,
               coalesce(f.gender, md.gender) AS gender, coalesce(f.age, md.age) AS age,
               coalesce(f.os, md.os) AS os,
               coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
               coalesce(messages_received, 0) AS messages_received,
               coalesce(messages_sent, 0) AS messages_sent,
               coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
        FROM f FULL JOIN md ON f.user_id = md.user_id AND f.event_date = md.event_date
             AND f.gender IS NOT DISTINCT FROM md.gender AND f.age IS NOT DISTINCT FROM md.age
             AND f.os IS NOT DISTINCT FROM md.os)""" + _SLICES_SELECT


# --- nightly report ----------------------------------------------------------------------


def daily_report_etl(spark: SparkSession, data_dir: str, day=LAST_DAY,
                     report_location: str | None = None) -> DataFrame:
    """Nightly job: one day's per-user activity summed by gender, age and OS into the long report
    table, replacing that day's partition (a retry leaves one copy, other days are untouched).
    Returns the day's rows as stored."""
    location = output_location(spark, data_dir, "daily_report", report_location)
    report_table.create_report_table(spark, location)
    feed, messages = logs(spark, data_dir)
    report_table.replace_days(P.daily_report(feed, messages, day, how="inner"), location, [day])
    return (report_table.read_report(spark, location)
            .where(F.col("event_date") == F.lit(str(day)).cast("date")))


DAILY_REPORT_ETL_SQL = ("WITH" + _ACTIVITY_CTES.format(start="2026-04-26", end="2026-04-26")
                        + _SLICES_SELECT)


def _days(start, end) -> list[dt.date]:
    start, end = P.as_date(start), P.as_date(end)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


RUNS_SCHEMA = "run string, day date"


def _record_days(spark: SparkSession, location: str, run: str, days: list) -> None:
    """Record days that a run has written; a null day ends the run."""
    spark.createDataFrame([(run, d) for d in days], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(location)


def _open_run(spark: SparkSession, location: str, start, end) -> tuple[str, set[dt.date]]:
    """The run over ``start..end`` that was stopped, with the days it has written, or else a new one."""
    span = f"{P.as_date(start)}..{P.as_date(end)}"
    runs: dict[str, set] = {}
    if storage.exists(spark, location):
        for r in spark.read.schema(RUNS_SCHEMA).parquet(location).where(F.col("run").startswith(span)).collect():
            runs.setdefault(r.run, set()).add(r.day)
    stopped = [run for run, days in runs.items() if None not in days]
    return (stopped[0], runs[stopped[0]]) if stopped else (f"{span} {fresh_run_id()}", set())


def daily_report_backfill(spark: SparkSession, data_dir: str, start=FIRST_DAY, end=LAST_DAY,
                          report_location: str | None = None, chunk_days: int = 28) -> DataFrame:
    """Run the nightly report for every day of ``start..end``, restartably.

    Days are processed in chunks of ``chunk_days``, each chunk one distributed job that computes
    all its days at once and replaces their partitions. After a chunk commits, its days are
    recorded beside the report. A run that was stopped is resumed by the next one over the same range, which
    skips those days. Once a range is complete, the next run computes all its days again, so rows that came
    late are counted. Returns the range's stored rows."""
    location = output_location(spark, data_dir, "daily_report", report_location)
    report_table.create_report_table(spark, location)
    run, done = _open_run(spark, f"{location}__runs", start, end)
    pending = [d for d in _days(start, end) if d not in done]
    feed, messages = logs(spark, data_dir)
    for i in range(0, len(pending), chunk_days):
        chunk = pending[i:i + chunk_days]
        days = [F.lit(str(d)).cast("date") for d in chunk]
        report = P.daily_report(feed, messages, chunk[0], chunk[-1], how="inner").where(
            F.col("event_date").isin(*days))
        report_table.replace_days(report, location, chunk)
        _record_days(spark, f"{location}__runs", run, chunk)
    _record_days(spark, f"{location}__runs", run, [None])
    return (report_table.read_report(spark, location)
            .where(F.col("event_date").between(F.lit(str(start)).cast("date"),
                                               F.lit(str(end)).cast("date"))))


DAILY_REPORT_BACKFILL_SQL = ("WITH" + _ACTIVITY_CTES.format(start="2026-03-02", end="2026-04-26")
                             + _SLICES_SELECT)


# --- feed KPIs ---------------------------------------------------------------------------


def feed_daily_kpis(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Daily feed KPIs for the last seven full days before ``as_of``."""
    feed = feed_log(spark, data_dir)
    start, end = P.trailing_days(as_of, days)
    return P.feed_daily_kpis(feed, start, end)


_KPIS_SELECT = """
SELECT CAST(time AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       round_even(count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) * 100 * 1000, 0) / 1000 AS ctr,
       CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS BIGINT) AS ios_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS BIGINT) AS android_users
FROM feed_actions {where}
GROUP BY 1"""

FEED_DAILY_KPIS_SQL = _KPIS_SELECT.format(
    where="WHERE CAST(time AS DATE) BETWEEN DATE '2026-04-20' AND DATE '2026-04-26'")


def kpi_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each daily feed KPI against the previous calendar day, whole history."""
    feed = feed_log(spark, data_dir)
    return P.kpi_day_over_day(P.feed_daily_kpis(feed))


_KPI_LONG = """k AS (""" + _KPIS_SELECT.format(where="") + """),
l AS (UNPIVOT (SELECT event_date, CAST(dau AS DOUBLE) AS dau, CAST(likes AS DOUBLE) AS likes,
        CAST(views AS DOUBLE) AS views, ctr, CAST(ads_users AS DOUBLE) AS ads_users,
        CAST(organic_users AS DOUBLE) AS organic_users, CAST(ios_users AS DOUBLE) AS ios_users,
        CAST(android_users AS DOUBLE) AS android_users FROM k)
      ON dau, likes, views, ctr, ads_users, organic_users, ios_users, android_users
      INTO NAME metric VALUE value)"""

KPI_DAY_OVER_DAY_SQL = "WITH " + _KPI_LONG + """
SELECT a.event_date, a.metric, a.value, b.value AS previous,
       round_even((a.value / NULLIF(b.value, 0) * 100 - 100) * 100, 0) / 100 AS change_pct
FROM l a LEFT JOIN l b ON b.metric = a.metric AND b.event_date = a.event_date - INTERVAL 1 DAY
"""


def kpi_report_text(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The morning feed report message for the day before ``as_of``: a dated header and one line
    of value and change per KPI. Output: ``(event_date, text)``."""
    feed = feed_log(spark, data_dir)
    report_day = P.as_date(as_of) - dt.timedelta(days=1)
    changes = P.kpi_day_over_day(P.feed_daily_kpis(feed, report_day - dt.timedelta(days=1), report_day))
    return P.kpi_report_text(changes.where(F.col("event_date") == F.lit(str(report_day)).cast("date")))


def feed_kpi_report(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7,
                    outbox_location: str | None = None) -> DataFrame:
    """Morning feed report: seven days of KPIs, yesterday's change against the day before, and one
    text row delivered to the outbox (kind 'feed_report', ts ``as_of``); a rerun replaces it.
    Returns ``(metric, value, previous, change_pct)`` for yesterday."""
    feed = feed_log(spark, data_dir)
    start, end = P.trailing_days(as_of, days)
    kpis = materialize(P.feed_daily_kpis(feed, start, end))
    changes = P.kpi_day_over_day(kpis)
    yesterday = changes.where(F.col("event_date") == F.lit(str(end)).cast("date"))
    text = P.kpi_report_text(yesterday)
    row = text.select(F.lit("feed_report").alias("kind"),
                      F.lit(f"{P.as_date(as_of)} 00:00:00").cast("timestamp_ntz").alias("ts"),
                      F.lit("feed_kpis").alias("metric"), F.lit(None).cast("double").alias("value"),
                      "text")
    outbox_sink.merge_outbox(spark, output_location(spark, data_dir, "outbox", outbox_location), row)
    return yesterday.select("metric", "value", "previous", "change_pct")


FEED_KPI_REPORT_SQL = "WITH " + _KPI_LONG + """
SELECT a.metric, a.value, b.value AS previous,
       round_even((a.value / NULLIF(b.value, 0) * 100 - 100) * 100, 0) / 100 AS change_pct
FROM l a LEFT JOIN l b ON b.metric = a.metric AND b.event_date = a.event_date - INTERVAL 1 DAY
WHERE a.event_date = DATE '2026-04-26'
"""


def weekly_kpi_report(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF,
                      outbox_location: str | None = None) -> DataFrame:
    """Monday report: the feed KPIs of every full week before ``as_of`` with their change against the week
    before. The newest week's text is delivered to the outbox (kind 'weekly_report'); a rerun replaces it."""
    changes = P.kpi_changes(materialize(P.feed_weekly_kpis(feed_log(spark, data_dir), as_of)), 7)
    newest = changes.where(F.col("week_start") == changes.agg(F.max("week_start")).scalar())
    text = P.kpi_report_text(newest.withColumnRenamed("week_start", "event_date"), "Feed report of the week")
    row = text.select(F.lit("weekly_report").alias("kind"),
                      F.lit(f"{P.as_date(as_of)} 00:00:00").cast("timestamp_ntz").alias("ts"),
                      F.lit("feed_kpis").alias("metric"), F.lit(None).cast("double").alias("value"), "text")
    outbox_sink.merge_outbox(spark, output_location(spark, data_dir, "outbox", outbox_location), row)
    return changes


WEEKLY_KPI_REPORT_SQL = """
WITH k AS (
  SELECT CAST(date_trunc('week', time) AS DATE) AS week_start, CAST(count(DISTINCT user_id) AS DOUBLE) AS wau,
         CAST(count_if(action = 'like') AS DOUBLE) AS likes, CAST(count_if(action = 'view') AS DOUBLE) AS views,
         round_even(count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) * 100 * 1000, 0) / 1000 AS ctr,
         CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS DOUBLE) AS ads_users,
         CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS DOUBLE) AS organic_users,
         CAST(count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS DOUBLE) AS ios_users,
         CAST(count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS DOUBLE) AS android_users
  FROM feed_actions WHERE time < TIMESTAMP '2026-04-27' GROUP BY 1),
l AS (SELECT * FROM k UNPIVOT INCLUDE NULLS (
        value FOR metric IN (wau, likes, views, ctr, ads_users, organic_users, ios_users, android_users)))
SELECT a.week_start, a.metric, a.value, b.value AS previous,
       round_even((a.value / NULLIF(b.value, 0) * 100 - 100) * 100, 0) / 100 AS change_pct
FROM l a LEFT JOIN l b ON b.metric = a.metric AND b.week_start = a.week_start - INTERVAL 7 DAY
"""


# --- unified log and the whole-app report ------------------------------------------------


def unified_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One action log from feed and message rows, messages labelled by their receiver."""
    feed, messages = logs(spark, data_dir)
    return P.unified_actions(feed, messages)


_UNIFIED = """u AS (
  SELECT user_id, CAST(time AS DATE) AS event_date, action, os, source FROM feed_actions
  UNION ALL
  SELECT user_id, CAST(time AS DATE), CASE WHEN receiver_id > 0 THEN 'message' ELSE 'n' END, os, source
  FROM message_actions)"""

UNIFIED_ACTIONS_SQL = "WITH " + _UNIFIED + "\nSELECT * FROM u"


def _activity_job(spark, data_dir, as_of, days, dim):
    feed, messages = logs(spark, data_dir)
    start, end = P.trailing_days(as_of, days)
    return P.activity_by(P.unified_actions_between(feed, messages, start, end), dim)


def activity_by_action(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Per day and action over seven days: users, actions, whole-app DAU and actions per user."""
    return _activity_job(spark, data_dir, as_of, days, "action")


def activity_by_os(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Per day and OS over seven days: users, actions, whole-app DAU and actions per user."""
    return _activity_job(spark, data_dir, as_of, days, "os")


def activity_by_source(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Per day and source over seven days: users, actions, whole-app DAU and actions per user."""
    return _activity_job(spark, data_dir, as_of, days, "source")


def _activity_sql(dim: str) -> str:
    return "WITH " + _UNIFIED + f""",
w AS (SELECT * FROM u WHERE event_date BETWEEN DATE '2026-04-20' AND DATE '2026-04-26'),
d AS (SELECT event_date, count(DISTINCT user_id) AS dau FROM w GROUP BY 1)
SELECT w.event_date, {dim}, CAST(count(DISTINCT user_id) AS BIGINT) AS num_users,
       CAST(count(*) AS BIGINT) AS num_actions, CAST(d.dau AS BIGINT) AS dau,
       round_even(count(*) / d.dau * 100, 0) / 100 AS per_user
FROM w JOIN d ON w.event_date = d.event_date
GROUP BY w.event_date, {dim}, d.dau"""


ACTIVITY_BY_ACTION_SQL = _activity_sql("action")
ACTIVITY_BY_OS_SQL = _activity_sql("os")
ACTIVITY_BY_SOURCE_SQL = _activity_sql("source")


def daily_ctr(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Daily likes, views and CTR as a fraction over the last seven days, from the feed part of
    the unified action log."""
    feed, messages = logs(spark, data_dir)
    start, end = P.trailing_days(as_of, days)
    return P.daily_ctr(P.unified_actions_between(feed, messages, start, end))


DAILY_CTR_SQL = "WITH " + _UNIFIED + """
SELECT event_date, CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       round_even(count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) * 1000, 0) / 1000 AS ctr
FROM u WHERE event_date BETWEEN DATE '2026-04-20' AND DATE '2026-04-26' AND action <> 'message'
GROUP BY 1
"""


def weekly_audience(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly audience flow of the feed: new, retained and gone users per Monday week, for weeks
    starting from ``as_of - 60`` to ``as_of - 5`` days."""
    feed = feed_log(spark, data_dir)
    as_of = P.as_date(as_of)
    return P.weekly_audience(feed, as_of - dt.timedelta(days=60), as_of - dt.timedelta(days=5))


WEEKLY_AUDIENCE_SQL = """
WITH uw AS (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS w FROM feed_actions),
st AS (
  SELECT a.w AS this_week,
         CASE WHEN EXISTS (SELECT 1 FROM uw b WHERE b.user_id = a.user_id AND b.w = a.w - INTERVAL 7 DAY)
              THEN 'retained' ELSE 'new' END AS status
  FROM uw a
  UNION ALL
  SELECT (a.w + INTERVAL 7 DAY)::DATE, 'gone' FROM uw a
  WHERE NOT EXISTS (SELECT 1 FROM uw b WHERE b.user_id = a.user_id AND b.w = a.w + INTERVAL 7 DAY))
SELECT this_week, status,
       CAST(CASE WHEN status = 'gone' THEN -count(*) ELSE count(*) END AS BIGINT) AS num_users
FROM st WHERE this_week BETWEEN DATE '2026-02-26' AND DATE '2026-04-22'
GROUP BY 1, 2
"""


def app_activity_report(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7,
                        output_location_dir: str | None = None,
                        outbox_location: str | None = None) -> DataFrame:
    """Morning whole-app report: actions per user by action, OS and source over seven days
    (``section, event_date, slice, ...``), with daily CTR and weekly audience flow written as side
    tables and one text row (kind 'app_report', ts ``as_of``) delivered to the outbox.

    The three breakdowns and the app-wide DAU share one aggregation of the unified log."""
    feed, messages = logs(spark, data_dir)
    start, end = P.trailing_days(as_of, days)
    actions = P.unified_actions_between(feed, messages, start, end)
    parts = P.activity_breakdowns(actions, ["action", "os", "source"])
    main = None
    for dim in ["action", "os", "source"]:
        sec = parts[dim].select(F.lit(dim).alias("section"), "event_date",
                                F.col(dim).cast("string").alias("slice"), "num_users",
                                "num_actions", "dau", "per_user")
        main = sec if main is None else main.unionByName(sec)
    main = materialize(main)
    base = output_location(spark, data_dir, "app_report", output_location_dir)
    stamp = str(P.as_date(as_of))
    P.daily_ctr(actions).write.mode("overwrite").parquet(f"{base}/daily_ctr/as_of={stamp}")
    as_of_d = P.as_date(as_of)
    (P.weekly_audience(feed, as_of_d - dt.timedelta(days=60), as_of_d - dt.timedelta(days=5))
     .write.mode("overwrite").parquet(f"{base}/weekly_audience/as_of={stamp}"))
    summary = (main.groupBy("section", "event_date").agg(F.sum("num_actions").alias("n"), F.max("dau").alias("dau"))
               .where(F.col("event_date") == F.lit(str(end)).cast("date"))
               .where(F.col("section") == "action"))
    text = summary.select(F.format_string("App report for %s: %d active users, %d actions",
                                          F.date_format("event_date", "dd-MM-yyyy"), "dau", "n").alias("text"))
    row = text.select(F.lit("app_report").alias("kind"),
                      F.lit(f"{stamp} 00:00:00").cast("timestamp_ntz").alias("ts"),
                      F.lit("app_activity").alias("metric"),
                      F.lit(None).cast("double").alias("value"), "text")
    outbox_sink.merge_outbox(spark, output_location(spark, data_dir, "outbox", outbox_location), row)
    return main


APP_ACTIVITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS section, event_date, CAST({d} AS VARCHAR) AS slice, num_users, num_actions, dau, per_user "
    f"FROM ({_activity_sql(d)})" for d in ["action", "os", "source"])
