"""Dashboard jobs over the feed and messenger logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.calendar import FIRST_DAY, LAST_DAY, LEARN_UNTIL, MONITOR_AS_OF
from feedlens.jobs.common import feed_log, logs, message_log, output_location
from feedlens.plans import activity as C
from feedlens.plans import audience as A
from feedlens.plans import product as P
from feedlens.plans import recommendations as R
from feedlens.sinks import outbox as outbox_sink
from feedlens.sources.tables import read_table


def active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active feed users with likes, views and CTR."""
    feed = feed_log(spark, data_dir)
    return A.active_users_by_period(feed)


ACTIVE_USERS_BY_PERIOD_SQL = """
WITH p AS (
  SELECT 'day' AS grain, CAST(time AS DATE) AS period_start, user_id, action FROM feed_actions
  UNION ALL SELECT 'week', date_trunc('week', time)::DATE, user_id, action FROM feed_actions
  UNION ALL SELECT 'month', date_trunc('month', time)::DATE, user_id, action FROM feed_actions)
SELECT grain, period_start, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM p GROUP BY 1, 2
"""


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed users by gender, age, operating system and acquisition source."""
    feed = feed_log(spark, data_dir)
    return A.audience_breakdown(feed)


AUDIENCE_BREAKDOWN_SQL = """
SELECT 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM feed_actions GROUP BY 1, 2
UNION ALL SELECT 'age', CAST(age AS VARCHAR), count(DISTINCT user_id) FROM feed_actions GROUP BY 1, 2
UNION ALL SELECT 'os', os, count(DISTINCT user_id) FROM feed_actions GROUP BY 1, 2
UNION ALL SELECT 'source', source, count(DISTINCT user_id) FROM feed_actions GROUP BY 1, 2
"""


def intraday_comparison(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF) -> DataFrame:
    """Today's closed 15-minute feed buckets beside the same clock times yesterday and a week ago."""
    feed = feed_log(spark, data_dir)
    return A.intraday_comparison(feed, as_of)


INTRADAY_COMPARISON_SQL = """
WITH grid AS (SELECT strftime(TIMESTAMP '2026-04-26 00:00:00' + i * INTERVAL 15 MINUTE, '%H:%M') AS hm
              FROM range(48) t(i)),
b AS (SELECT CAST(time AS DATE) AS d, strftime(time_bucket(INTERVAL 15 MINUTE, time), '%H:%M') AS hm,
             user_id, action FROM feed_actions
      WHERE CAST(time AS DATE) IN (DATE '2026-04-26', DATE '2026-04-25', DATE '2026-04-19')),
agg AS (SELECT d, hm, count(DISTINCT user_id) AS users, count_if(action = 'view') AS views
        FROM b GROUP BY 1, 2)
SELECT g.hm,
  CAST(coalesce(max(users) FILTER (WHERE d = DATE '2026-04-26'), 0) AS BIGINT) AS users_today,
  CAST(coalesce(max(users) FILTER (WHERE d = DATE '2026-04-25'), 0) AS BIGINT) AS users_yesterday,
  CAST(coalesce(max(users) FILTER (WHERE d = DATE '2026-04-19'), 0) AS BIGINT) AS users_week_ago,
  CAST(coalesce(max(views) FILTER (WHERE d = DATE '2026-04-26'), 0) AS BIGINT) AS views_today,
  CAST(coalesce(max(views) FILTER (WHERE d = DATE '2026-04-25'), 0) AS BIGINT) AS views_yesterday,
  CAST(coalesce(max(views) FILTER (WHERE d = DATE '2026-04-19'), 0) AS BIGINT) AS views_week_ago
FROM grid g LEFT JOIN agg ON agg.hm = g.hm GROUP BY g.hm
"""


def intraday_dashboard(spark: SparkSession, data_dir: str, as_of=MONITOR_AS_OF) -> DataFrame:
    """Operational feed dashboard: today's users, likes, views, CTR and new users, in total and by OS and source, beside yesterday
    and a week ago."""
    return A.intraday_dashboard(feed_log(spark, data_dir), as_of)


INTRADAY_DASHBOARD_SQL = """
WITH f AS (SELECT *, time = min(time) OVER (PARTITION BY user_id) AS is_first, DATE '2026-04-26' - CAST(time AS DATE) AS back,
                  strftime(time_bucket(INTERVAL 15 MINUTE, time), '%H:%M') AS hm FROM feed_actions),
r AS (SELECT * FROM f WHERE back IN (0, 1, 7) AND hm < '12:00'),
s AS (SELECT 'all' AS dimension, 'all' AS dimension_value, back, hm, user_id, action, is_first FROM r
      UNION ALL SELECT 'os', os, back, hm, user_id, action, is_first FROM r
      UNION ALL SELECT 'source', source, back, hm, user_id, action, is_first FROM r),
g AS (SELECT strftime(TIMESTAMP '2026-04-26 00:00:00' + i * INTERVAL 15 MINUTE, '%H:%M') AS hm, dimension, dimension_value, back
      FROM range(48) t(i), (SELECT dimension, dimension_value FROM s UNION SELECT 'all', 'all'), (VALUES (0), (1), (7)) d(back)),
m AS (SELECT g.hm, g.dimension, g.dimension_value, g.back, count(DISTINCT user_id) AS users, count(*) FILTER (action = 'view') AS views,
             count(*) FILTER (action = 'like') AS likes, count(DISTINCT user_id) FILTER (is_first) AS new_users
      FROM g LEFT JOIN s ON s.hm = g.hm AND s.back = g.back AND s.dimension = g.dimension AND s.dimension_value IS NOT DISTINCT FROM g.dimension_value
      GROUP BY ALL),
l AS (SELECT hm, dimension, dimension_value, back, 'users' AS metric, CAST(users AS DOUBLE) AS v FROM m
      UNION ALL SELECT hm, dimension, dimension_value, back, 'views', views FROM m
      UNION ALL SELECT hm, dimension, dimension_value, back, 'likes', likes FROM m
      UNION ALL SELECT hm, dimension, dimension_value, back, 'ctr', likes / NULLIF(views, 0) FROM m
      UNION ALL SELECT hm, dimension, dimension_value, back, 'new_users', new_users FROM m)
SELECT hm, dimension, dimension_value, metric, max(v) FILTER (back = 0) AS today, max(v) FILTER (back = 1) AS yesterday,
       max(v) FILTER (back = 7) AS week_ago
FROM l GROUP BY ALL
"""


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New feed users per date of their first feed row."""
    feed = feed_log(spark, data_dir)
    return A.new_users_daily(feed)


NEW_USERS_DAILY_SQL = """
SELECT d AS event_date, CAST(count(*) AS BIGINT) AS new_users
FROM (SELECT user_id, CAST(min(time) AS DATE) AS d FROM feed_actions GROUP BY 1) GROUP BY 1
"""


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, users of both feed and messenger against users of only one, with their actions."""
    feed, messages = logs(spark, data_dir)
    return A.service_overlap(feed, messages)


SERVICE_OVERLAP_SQL = """
WITH f AS (SELECT CAST(time AS DATE) AS event_date, user_id, count(*) AS feed_rows FROM feed_actions GROUP BY 1, 2),
m AS (SELECT CAST(time AS DATE) AS event_date, user_id, count(*) AS messages_sent FROM message_actions GROUP BY 1, 2),
j AS (SELECT coalesce(f.event_date, m.event_date) AS event_date, feed_rows, messages_sent
      FROM f FULL JOIN m ON f.event_date = m.event_date AND f.user_id = m.user_id)
SELECT event_date,
       CASE WHEN feed_rows IS NOT NULL AND messages_sent IS NOT NULL THEN 'both'
            WHEN feed_rows IS NOT NULL THEN 'feed_only' ELSE 'messenger_only' END AS segment,
       CAST(count(*) AS BIGINT) AS users, CAST(coalesce(sum(feed_rows), 0) AS BIGINT) AS feed_rows,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent
FROM j GROUP BY 1, 2
"""


def service_overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of both feed and messenger against users of only one over all time, in total and by OS and source."""
    return A.service_overlap_profile(*logs(spark, data_dir))


SERVICE_OVERLAP_PROFILE_SQL = """
WITH r AS (SELECT user_id, os, source, 1 AS f, 0 AS m FROM feed_actions UNION ALL SELECT user_id, os, source, 0, 1 FROM message_actions),
u AS (SELECT user_id, CASE WHEN max(f) = 1 AND max(m) = 1 THEN 'both' WHEN max(f) = 1 THEN 'feed_only' ELSE 'messenger_only' END AS segment
      FROM r GROUP BY 1),
s AS (SELECT 'all' AS dimension, 'all' AS dimension_value, user_id, f, m FROM r
      UNION ALL SELECT 'os', os, user_id, f, m FROM r UNION ALL SELECT 'source', source, user_id, f, m FROM r)
SELECT dimension, dimension_value, segment, CAST(count(DISTINCT s.user_id) AS BIGINT) AS users,
       CAST(sum(f) AS BIGINT) AS feed_rows, CAST(sum(m) AS BIGINT) AS messages_sent
FROM s JOIN u ON s.user_id IS NOT DISTINCT FROM u.user_id GROUP BY 1, 2, 3
"""


def activation_report(spark: SparkSession, data_dir: str, start=FIRST_DAY) -> DataFrame:
    """How many registered users start to view, like and message in their first week, and stay for a month, by registration week
    and acquisition source."""
    return A.activation_report(read_table(spark, data_dir, "registrations"), *logs(spark, data_dir), start)


ACTIVATION_REPORT_SQL = """
WITH r AS (SELECT * FROM registrations WHERE registered_on >= DATE '2026-03-02'),
a AS (SELECT user_id, action, CAST(time AS DATE) AS d FROM feed_actions
      UNION ALL SELECT user_id, 'message sent', CAST(time AS DATE) FROM message_actions),
u AS (SELECT r.user_id, r.registered_on, r.source,
             coalesce(bool_or(action = 'view' AND d BETWEEN registered_on AND registered_on + 6), false) AS viewed,
             coalesce(bool_or(action = 'like' AND d BETWEEN registered_on AND registered_on + 6), false) AS liked,
             coalesce(bool_or(action = 'message sent' AND d BETWEEN registered_on AND registered_on + 6), false) AS messaged,
             coalesce(bool_or(d >= registered_on + 30), false) AS stayed
      FROM r LEFT JOIN a ON a.user_id = r.user_id GROUP BY 1, 2, 3)
SELECT CAST(date_trunc('week', registered_on) AS DATE) AS week_start, source, CAST(count(*) AS BIGINT) AS registered,
       CAST(count_if(viewed) AS BIGINT) AS viewed, CAST(count_if(liked) AS BIGINT) AS liked,
       CAST(count_if(messaged) AS BIGINT) AS messaged, CAST(count_if(stayed) AS BIGINT) AS stayed
FROM u GROUP BY 1, 2
"""


def top_posts_by_city(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most viewed posts per city with their share of the city's views."""
    feed = feed_log(spark, data_dir)
    return A.top_posts_by_city(feed, k)


TOP_POSTS_BY_CITY_SQL = """
WITH v AS (SELECT city, post_id, count(*) AS views FROM feed_actions
           WHERE action = 'view' AND city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY views DESC, post_id) AS rank,
             sum(views) OVER (PARTITION BY city) AS tot FROM v)
SELECT city, CAST(rank AS INTEGER) AS rank, post_id, CAST(views AS BIGINT) AS views, views / tot AS share
FROM r WHERE rank <= 10
"""


def segment_preferences(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most viewed posts of each age band, OS and country, to choose what each audience is shown."""
    return A.segment_preferences(feed_log(spark, data_dir), k)


SEGMENT_PREFERENCES_SQL = """
WITH s AS (SELECT 'age_band' AS dimension, CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) AS segment, post_id
           FROM feed_actions WHERE action = 'view'
           UNION ALL SELECT 'os', os, post_id FROM feed_actions WHERE action = 'view'
           UNION ALL SELECT 'country', country, post_id FROM feed_actions WHERE action = 'view'),
v AS (SELECT dimension, segment, post_id, count(*) AS views FROM s WHERE segment IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension, segment ORDER BY views DESC, post_id) AS rank,
             sum(views) OVER (PARTITION BY dimension, segment) AS tot FROM v)
SELECT dimension, segment, CAST(rank AS INTEGER) AS rank, post_id, CAST(views AS BIGINT) AS views, views / tot AS share
FROM r WHERE rank <= 10
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohort retention of feed users."""
    feed = feed_log(spark, data_dir)
    return A.cohort_retention(feed)


COHORT_RETENTION_SQL = """
WITH uw AS (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS w FROM feed_actions),
c AS (SELECT user_id, min(w) AS cohort_week FROM uw GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1),
last AS (SELECT max(w) AS lw FROM uw),
grid AS (SELECT cohort_week, cohort_users, CAST(k AS INTEGER) AS week_offset FROM sizes, last,
         range(0, CAST(datediff('day', cohort_week, lw) / 7 AS BIGINT) + 1) t(k)),
act AS (SELECT cohort_week, CAST(datediff('day', cohort_week, w) / 7 AS INTEGER) AS week_offset,
               count(*) AS active_users
        FROM uw JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, CAST(cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(active_users, 0) AS BIGINT) AS active_users,
       coalesce(active_users, 0) / cohort_users AS retention
FROM grid g LEFT JOIN act a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset
"""


def campaign_retention(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Users by acquisition source and first date, and how many are active 30+ days later."""
    feed = feed_log(spark, data_dir)
    return A.campaign_retention(feed, days)


CAMPAIGN_RETENTION_SQL = """
WITH r AS (SELECT user_id, time, source,
                  row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) AS rn,
                  max(time) OVER (PARTITION BY user_id) AS last_time FROM feed_actions),
f AS (SELECT source, CAST(time AS DATE) AS first_date,
             CAST(last_time AS DATE) >= CAST(time AS DATE) + INTERVAL 30 DAY AS kept FROM r WHERE rn = 1)
SELECT source, first_date, CAST(count(*) AS BIGINT) AS users,
       CAST(count_if(kept) AS BIGINT) AS retained, count_if(kept) / count(*) AS share
FROM f GROUP BY 1, 2
"""


def audience_drop(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """OS and country segments ranked by daily active users lost on ``day`` against the mean of
    the previous seven days."""
    feed = feed_log(spark, data_dir)
    return A.audience_drop(feed, day)


AUDIENCE_DROP_SQL = """
WITH d AS (SELECT os, country, CAST(time AS DATE) AS d, count(DISTINCT user_id) AS dau
           FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2026-04-19' AND DATE '2026-04-26'
           GROUP BY 1, 2, 3),
s AS (SELECT os, country, CAST(coalesce(sum(dau) FILTER (WHERE d = DATE '2026-04-26'), 0) AS BIGINT) AS dau,
             coalesce(sum(dau) FILTER (WHERE d < DATE '2026-04-26'), 0) / 7.0 AS prev_mean
      FROM d GROUP BY 1, 2)
SELECT os, country, dau, prev_mean, prev_mean - dau AS "drop",
       CAST(rank() OVER (ORDER BY prev_mean - dau DESC) AS INTEGER) AS drop_rank
FROM s
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct daily active users of the whole app and of each action."""
    feed, messages = logs(spark, data_dir)
    return A.approx_daily_active_users(P.unified_actions(feed, messages))


def audience_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly feed audience: first-time users told apart from returning ones by their registration, beside retained and gone users."""
    return A.audience_lifecycle(read_table(spark, data_dir, "registrations"), feed_log(spark, data_dir))


AUDIENCE_LIFECYCLE_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week FROM feed_actions),
s AS (SELECT w.week, CASE WHEN b.user_id IS NOT NULL THEN 'retained' WHEN date_trunc('week', r.registered_on) = w.week THEN 'first_time' ELSE 'returning' END AS status, 1 AS n
      FROM w LEFT JOIN w b ON b.user_id = w.user_id AND b.week = w.week - 7 LEFT JOIN registrations r ON r.user_id = w.user_id
      UNION ALL
      SELECT w.week + 7, 'gone', -1 FROM w LEFT JOIN w a ON a.user_id = w.user_id AND a.week = w.week + 7 WHERE a.user_id IS NULL)
SELECT CAST(week AS DATE) AS week_start, status, CAST(sum(n) AS BIGINT) AS num_users FROM s WHERE week <= (SELECT max(week) FROM w) GROUP BY 1, 2
"""


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user across feed and messenger: when they began and ended and what was done in them."""
    return C.user_sessions(*logs(spark, data_dir), gap_minutes)


USER_SESSIONS_SQL = """
WITH r AS (SELECT user_id, time, 1 AS f, 0 AS m FROM feed_actions UNION ALL SELECT user_id, time, 0, 1 FROM message_actions),
g AS (SELECT *, CASE WHEN time - lag(time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM r WINDOW w AS (PARTITION BY user_id ORDER BY time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY time) AS session FROM g)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, CAST(sum(f) AS BIGINT) AS feed_rows, CAST(sum(m) AS BIGINT) AS messages_sent,
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS duration_s
FROM s GROUP BY user_id, session
"""


def messenger_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the messenger start conversations: how many of each day's messages are answered, and how fast."""
    return C.messenger_replies(message_log(spark, data_dir))


MESSENGER_REPLIES_SQL = """
WITH m AS (SELECT user_id, receiver_id, time FROM message_actions WHERE receiver_id > 0 AND receiver_id <> user_id),
r AS (SELECT m.time, epoch_us(b.time) - epoch_us(m.time) AS wait
      FROM m ASOF LEFT JOIN (SELECT DISTINCT * FROM m) b ON b.user_id = m.receiver_id AND b.receiver_id = m.user_id AND b.time > m.time)
SELECT CAST(time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS messages, CAST(count(wait) AS BIGINT) AS answered,
       CAST(count(*) FILTER (WHERE wait <= 86400000000) AS BIGINT) AS answered_24h, quantile_cont(wait, 0.5) / 1e6 AS median_reply_s
FROM r GROUP BY 1
"""


def post_recommendations(spark: SparkSession, data_dir: str, until=LEARN_UNTIL, k: int = 10, outbox_location: str | None = None) -> DataFrame:
    """Ten new posts for each feed user, learned from what they and users of a similar taste liked before ``until``.

    The share of users who later like one of their posts is reported in the outbox (kind 'recommendations'), beside that of the most liked
    posts."""
    recommended, quality = R.post_recommendations(feed_log(spark, data_dir), until, k)
    text = F.format_string("Posts chosen by %s: %s of %d users later liked one of theirs", F.col("method"),
                           F.coalesce(F.format_string("%.1f%%", F.col("rate") * 100), F.lit("none")), F.col("users"))
    report = quality.select(F.lit("recommendations").alias("kind"), F.lit(str(until)).cast("timestamp_ntz").alias("ts"), F.col("method").alias("metric"),
                            F.col("rate").alias("value"), text.alias("text"))
    outbox_sink.merge_outbox(spark, output_location(spark, data_dir, "outbox", outbox_location), report)
    return recommended
