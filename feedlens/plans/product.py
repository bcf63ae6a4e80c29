"""Product metrics of the feed and the messenger: per-user daily activity, the daily dimension
report, feed KPIs and their day-over-day change, the unified action log, actions per user by
slice, daily CTR and the weekly audience flow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import action_is, event_date, ratio, round_even, week_start
from feedlens.operators.aggregates import date_window, dimension_slices

ATTRIBUTES = ["gender", "age", "os"]
FEED_MEASURES = ["views", "likes"]
MESSAGE_MEASURES = ["messages_received", "messages_sent", "users_received", "users_sent"]
REPORT_MEASURES = FEED_MEASURES + MESSAGE_MEASURES
KPIS = ["dau", "likes", "views", "ctr", "ads_users", "organic_users", "ios_users", "android_users"]


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def trailing_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` full days before ``as_of``: ``(as_of - days, as_of - 1)``."""
    end = as_date(as_of) - dt.timedelta(days=1)
    return end - dt.timedelta(days=days - 1), end


# --- per-user daily activity -------------------------------------------------------------

def user_feed_daily(feed: DataFrame, start, end=None) -> DataFrame:
    """Views and likes per (user, date, gender, age, os) for the dates ``start..end``.

    Actions are compared exactly; other spellings count as neither, so a group may show 0 and 0.
    """
    end = end or start
    return (feed.where(date_window("time", start, end))
            .groupBy("user_id", event_date("time").alias("event_date"), *ATTRIBUTES)
            .agg(F.count_if(action_is("view")).alias("views"),
                 F.count_if(action_is("like")).alias("likes")))


def user_message_daily(messages: DataFrame, start, end=None, how: str = "inner",
                       feed: DataFrame | None = None) -> DataFrame:
    """Messages sent and received and distinct partners per user and date.

    Per sender: ``messages_sent`` (rows with a receiver) and ``users_sent`` (distinct receivers);
    per receiver: ``messages_received`` and ``users_received`` (distinct senders). Attributes are
    the maximum over the user's sent rows of the date.

    ``how='inner'`` keeps users who both sent and received. ``how='full'`` keeps everyone; a
    receive-only user takes the maximum attributes of their feed rows that date (``feed``), else
    null, and missing measures are 0.
    """
    end = end or start
    # Counted first by all that the rest needs: numbers are summed in hash tables, maxima of texts need a sort.
    m = (messages.where(date_window("time", start, end))
         .groupBy("user_id", "receiver_id", event_date("time").alias("event_date"), *ATTRIBUTES)
         .agg(F.count(F.lit(1)).alias("_n")))
    sent = m.groupBy("user_id", "event_date").agg(
        F.coalesce(F.sum(F.when(F.col("receiver_id").isNotNull(), F.col("_n"))), F.lit(0)).alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
        *[F.max(c).alias(c) for c in ATTRIBUTES])
    received = (m.where(F.col("receiver_id").isNotNull())
                .groupBy(F.col("receiver_id").alias("user_id"), "event_date")
                .agg(F.sum("_n").alias("messages_received"),
                     F.count_distinct("user_id").alias("users_received")))
    cols = ["user_id", "event_date", *ATTRIBUTES, "messages_sent", "users_sent",
            "messages_received", "users_received"]
    if how == "inner":
        return sent.join(received, ["user_id", "event_date"], "inner").select(*cols)
    if how != "full":
        raise ValueError("how must be 'inner' or 'full'")
    both = sent.join(received, ["user_id", "event_date"], "full")
    if feed is not None:
        feed_attrs = (feed.where(date_window("time", start, end))
                      .groupBy("user_id", event_date("time").alias("event_date"))
                      .agg(*[F.max(c).alias(f"_f_{c}") for c in ATTRIBUTES]))
        both = both.join(feed_attrs, ["user_id", "event_date"], "left")
        sent_seen = F.col("messages_sent").isNotNull()
        both = both.select("user_id", "event_date", *[
            F.when(sent_seen, F.col(c)).otherwise(F.col(f"_f_{c}")).alias(c) for c in ATTRIBUTES],
            *MESSAGE_MEASURES)
    return both.fillna(0, subset=MESSAGE_MEASURES).select(*cols)


def user_activity_daily(feed_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Per-user feed and message rows side by side, matched on user, date and attributes with a
    null matching a null; measures missing on one side are 0, keys are never filled."""
    keys = ["user_id", "event_date", *ATTRIBUTES]
    f, m = feed_daily.alias("f"), message_daily.alias("m")
    cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    joined = f.join(m, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"m.{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(f"f.{c}"), F.lit(0)).cast("long").alias(c) for c in FEED_MEASURES],
        *[F.coalesce(F.col(f"m.{c}"), F.lit(0)).cast("long").alias(c) for c in MESSAGE_MEASURES])


def dimension_report(activity: DataFrame) -> DataFrame:
    """Sum the six per-user measures per date by gender, age and OS into the long report
    ``(event_date, dimension, dimension_value, views, likes, messages_received, messages_sent,
    users_received, users_sent)``. ``users_*`` are sums of per-user partner counts."""
    return dimension_slices(activity, ATTRIBUTES, REPORT_MEASURES, keys=["event_date"])


def daily_report(feed: DataFrame, messages: DataFrame, start, end=None,
                 how: str = "inner") -> DataFrame:
    """The daily dimension report for every date of ``start..end`` in one job.

    ``how='inner'`` keeps message measures only for users who both sent and received;
    ``how='full'`` counts every sender and receiver."""
    end = end or start
    fd = user_feed_daily(feed, start, end)
    md = user_message_daily(messages, start, end, how=how, feed=feed if how == "full" else None)
    return dimension_report(user_activity_daily(fd, md))


# --- feed KPIs ---------------------------------------------------------------------------

def feed_daily_kpis(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Daily feed KPIs: ``dau, likes, views, ctr`` (percent, 3 places, half to even) and distinct
    ads, organic, iOS and Android users, for dates ``start..end`` (all dates when None)."""
    rows = feed if start is None else feed.where(date_window("time", start, end))
    return feed_kpis(rows, event_date("time").alias("event_date"), "event_date", "dau")


def feed_weekly_kpis(feed: DataFrame, before) -> DataFrame:
    """The feed KPIs of each week (Monday to Sunday) that ends before ``before``, by ``week_start``; users
    (``wau``) are distinct within the week."""
    monday = as_date(before) - dt.timedelta(days=as_date(before).weekday())
    rows = feed.where(F.col("time") < F.lit(f"{monday} 00:00:00").cast("timestamp_ntz"))
    return feed_kpis(rows, week_start("time").alias("week_start"), "week_start", "wau")


def feed_kpis(rows: DataFrame, period: Column, key: str, users: str) -> DataFrame:
    """The feed KPIs of each ``period``, a column named ``key``; active users are named ``users``.

    The five distinct counts are reduced to per-user flags in a first aggregation, so the second
    one needs no ``Expand`` of the raw rows and both stages combine map-side."""
    per_user = rows.groupBy(period, "user_id").agg(
        F.count_if(action_is("like")).alias("likes"),
        F.count_if(action_is("view")).alias("views"),
        F.bool_or(F.col("source") == "ads").alias("ads"),
        F.bool_or(F.col("source") == "organic").alias("organic"),
        F.bool_or(F.col("os") == "iOS").alias("ios"),
        F.bool_or(F.col("os") == "Android").alias("android"))
    counted = per_user.groupBy(key).agg(
        F.count(F.lit(1)).alias(users),
        F.sum("likes").alias("likes"), F.sum("views").alias("views"),
        F.count_if("ads").alias("ads_users"), F.count_if("organic").alias("organic_users"),
        F.count_if("ios").alias("ios_users"), F.count_if("android").alias("android_users"))
    return counted.select(
        key, users, "likes", "views",
        round_even(ratio("likes", "views") * 100, 3).alias("ctr"),
        "ads_users", "organic_users", "ios_users", "android_users")


def kpis_long(kpis: DataFrame) -> DataFrame:
    """``(period, metric, value)`` rows of the eight KPIs; the period is the first column."""
    key, *names = kpis.columns
    return kpis.select(key, *[F.col(k).cast("double").alias(k) for k in names]).unpivot(
        key, names, "metric", "value")


def change_pct(value, previous):
    """``value / previous * 100 - 100`` to 2 places, half to even; null if previous is 0 or null."""
    return round_even(ratio(value, previous) * 100 - 100, 2)


def kpi_day_over_day(kpis: DataFrame) -> DataFrame:
    """Each KPI's percent change against the previous calendar day."""
    return kpi_changes(kpis, 1)


def kpi_changes(kpis: DataFrame, days: int) -> DataFrame:
    """Each KPI's percent change against the period that began ``days`` days earlier.

    That period is found by a join on its date rather than by row position, so a missing
    one gives a null change instead of a comparison with an older one."""
    key = kpis.columns[0]
    long = kpis_long(kpis)
    prev = long.select(F.date_add(key, days).alias(key), "metric",
                       F.col("value").alias("previous"))
    return (long.join(prev, [key, "metric"], "left")
            .select(key, "metric", "value", "previous",
                    change_pct("value", "previous").alias("change_pct")))


def kpi_report_text(changes: DataFrame, title: str = "Feed report") -> DataFrame:
    """One text per report date: a dated header (dd-MM-yyyy) and one line per KPI with its value
    and change against the day before. Input: ``kpi_day_over_day`` rows."""
    order = F.array_position(F.array(*[F.lit(k) for k in KPIS]), F.col("metric"))
    value_text = F.when(F.col("metric") == "ctr", F.format_number("value", 3)).otherwise(
        F.format_number("value", 0))
    change_text = F.when(F.col("change_pct").isNull(), F.lit("n/a")).otherwise(
        F.concat(F.when(F.col("change_pct") > 0, F.lit("+")).otherwise(F.lit("")),
                 F.format_number("change_pct", 2), F.lit("%")))
    lines = changes.select("event_date", order.alias("_o"),
                           F.format_string("%s: %s (%s)", F.col("metric"), value_text,
                                           change_text).alias("_line"))
    return (lines.groupBy("event_date")
            .agg(F.array_sort(F.collect_list(F.struct("_o", "_line"))).alias("_lines"))
            .select("event_date",
                    F.concat(F.lit(f"{title} for "), F.date_format("event_date", "dd-MM-yyyy"),
                             F.lit("\n"), F.array_join(F.col("_lines._line"), "\n")).alias("text")))


# --- unified action log ------------------------------------------------------------------

def unified_actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One log ``(user_id, event_date, action, os, source)`` from both logs. Feed rows keep their
    action; message rows are 'message' when ``receiver_id > 0``, else 'n'."""
    f = feed.select("user_id", event_date("time").alias("event_date"), "action", "os", "source")
    label = F.when(F.col("receiver_id") > 0, F.lit("message")).otherwise(F.lit("n"))
    m = messages.select("user_id", event_date("time").alias("event_date"), label.alias("action"),
                        "os", "source")
    return f.unionByName(m)


def unified_actions_between(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Unified rows of the dates ``start..end``, filtered at each scan."""
    return unified_actions(feed.where(date_window("time", start, end)),
                           messages.where(date_window("time", start, end)))


def activity_breakdowns(actions: DataFrame, dims: list[str]) -> dict[str, DataFrame]:
    """Per (event_date, slice) of each of ``dims``: ``num_users``, ``num_actions``, the whole
    app's ``dau`` of the date and ``per_user = num_actions / dau`` (2 places, half to even).

    Rows are first reduced to (date, user, *dims) counts. One grouping-sets aggregation then
    yields every breakdown and the app-wide distinct users in the same pass, and the DAU is
    attached to each slice by a window over the aggregated rows of its date, so the log is read
    and shuffled once for all of them."""
    base = actions.groupBy("event_date", "user_id", *dims).agg(F.count(F.lit(1)).alias("_n"))
    sets = [["event_date", d] for d in dims] + [["event_date"]]
    n = len(dims)
    agg = base.groupingSets(sets, "event_date", *dims).agg(
        F.grouping_id("event_date", *dims).alias("_gid"),
        F.count_distinct("user_id").alias("num_users"), F.sum("_n").alias("num_actions"))
    whole_app = (1 << n) - 1
    per_date = Window.partitionBy("event_date")
    agg = agg.withColumn("dau", F.max(F.when(F.col("_gid") == whole_app, F.col("num_users"))).over(per_date))
    out = {}
    for i, d in enumerate(dims):
        gid = whole_app - (1 << (n - 1 - i))
        out[d] = (agg.where(F.col("_gid") == gid)
                  .select("event_date", d, "num_users", "num_actions", "dau",
                          round_even(ratio("num_actions", "dau"), 2).alias("per_user")))
    return out


def activity_by(actions: DataFrame, dim: str) -> DataFrame:
    return activity_breakdowns(actions, [dim])[dim]


def daily_ctr(actions: DataFrame) -> DataFrame:
    """Likes, views and CTR as a fraction (3 places) per date over unified rows that are not
    'message'; other values count as neither."""
    return (actions.where(F.col("action") != "message")
            .groupBy("event_date")
            .agg(F.count_if(action_is("like")).alias("likes"),
                 F.count_if(action_is("view")).alias("views"))
            .select("event_date", "likes", "views",
                    round_even(ratio("likes", "views"), 3).alias("ctr")))


# --- weekly audience ---------------------------------------------------------------------

def user_weeks(feed: DataFrame) -> DataFrame:
    """The Monday weeks in which each user is active: distinct ``(user_id, week)``."""
    return feed.where(F.col("time").isNotNull()).select("user_id", week_start("time").alias("week")).distinct()


def weekly_audience(feed: DataFrame, first_week=None, last_week=None) -> DataFrame:
    """Weekly audience flow ``(this_week, status, num_users)``.

    For each week a user is active in: 'retained' if also active the week before, else 'new'
    (returning users are new). For each active week not followed by activity: 'gone' in the next
    week, reported as a negative count. Statuses use the whole history; output weeks are cut to
    ``first_week..last_week`` (either may be None)."""
    by_week = Window.partitionBy("user_id").orderBy("week")
    weeks = user_weeks(feed).select("week", F.lag("week").over(by_week).alias("before"), F.lead("week").over(by_week).alias("after"))
    next_week = F.date_add("week", 7)
    active = F.struct(F.col("week").alias("this_week"),
                      F.when(F.col("before") == F.date_sub("week", 7), "retained").otherwise("new").alias("status"))
    left = F.struct(next_week.alias("this_week"),
                    F.when(F.col("after").isNull() | (F.col("after") != next_week), "gone").alias("status"))
    rows = weeks.select(F.inline(F.array(active, left))).where(F.col("status").isNotNull())
    if first_week is not None:
        rows = rows.where(F.col("this_week") >= F.lit(str(first_week)).cast("date"))
    if last_week is not None:
        rows = rows.where(F.col("this_week") <= F.lit(str(last_week)).cast("date"))
    counted = rows.groupBy("this_week", "status").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("this_week", "status",
                          F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n"))
                          .cast("long").alias("num_users"))
