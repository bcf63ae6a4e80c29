"""Audience analyses for dashboards: active users per calendar period, audience breakdowns,
intraday comparison, new users, service overlap, top posts per city, cohort and campaign
retention, segment drops and approximate daily active users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    action_is, event_date, hour_minute, month_start, ratio, time_bucket, week_start)
from feedlens.operators.aggregates import date_window, time_range, top_items_per_group
from feedlens.operators.two_sample import mid_ranks
from feedlens.plans.monitoring import monitoring_window
from feedlens.plans.product import as_date, user_weeks
from feedlens.session import materialize

AUDIENCE_DIMENSIONS = ["gender", "age", "os", "source"]


def active_users_by_period(feed: DataFrame) -> DataFrame:
    """Active users, likes, views and CTR per (grain, period_start) for grains 'day', 'week'
    (Monday) and 'month'. Rows are first reduced to (user, day), then expanded to their three
    periods, so each period's distinct count combines map-side."""
    per_day = feed.groupBy("user_id", event_date("time").alias("d")).agg(
        F.count_if(action_is("like")).alias("likes"), F.count_if(action_is("view")).alias("views"))
    periods = per_day.select("user_id", "likes", "views", F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), F.col("d").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_start("d").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start("d").alias("period_start")),
    )).alias("p")).select("p.grain", "p.period_start", "user_id", "likes", "views")
    return (periods.groupBy("grain", "period_start")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .select("grain", "period_start", "active_users", "likes", "views",
                    ratio("likes", "views").alias("ctr")))


def audience_breakdown(feed: DataFrame, dims: list[str] = AUDIENCE_DIMENSIONS) -> DataFrame:
    """Distinct users per (dimension, dimension_value); a null value is its own slice. Rows are
    first reduced to each user's distinct attribute combinations."""
    combos = feed.select("user_id", *dims).distinct()
    stacked = combos.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
        for d in dims])).alias("s")).select("s.dimension", "s.dimension_value", "user_id")
    return stacked.groupBy("dimension", "dimension_value").agg(
        F.count_distinct("user_id").alias("users"))


def intraday_comparison(feed: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """Today's closed buckets (up to the bucket holding ``as_of``) beside the same clock times
    yesterday and a week ago: users and views per ``hm``, 0 where a bucket has no rows."""
    as_of = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    today = dt.datetime.combine(as_of.date(), dt.time())
    open_start = today + dt.timedelta(minutes=((as_of - today).seconds // 60) // minutes * minutes)
    closed = int((open_start - today).total_seconds() // 60 // minutes)
    offsets = {"today": 0, "yesterday": 1, "week_ago": 7}
    cond = F.lit(False)
    for back in offsets.values():
        day0 = today - dt.timedelta(days=back)
        cond = cond | time_range("time", day0, open_start - dt.timedelta(days=back))
    rows = (feed.where(cond)
            .select(F.datediff(F.lit(str(as_of.date())).cast("date"), event_date("time")).alias("back"),
                    hour_minute(time_bucket("time", minutes)).alias("hm"), "user_id", "action"))
    per = rows.groupBy("hm", "back").agg(F.count_distinct("user_id").alias("users"),
                                         F.count_if(action_is("view")).alias("views"))
    wide = per.groupBy("hm").agg(
        *[F.max(F.when(F.col("back") == b, F.col("users"))).alias(f"users_{k}") for k, b in offsets.items()],
        *[F.max(F.when(F.col("back") == b, F.col("views"))).alias(f"views_{k}") for k, b in offsets.items()])
    spark = feed.sparkSession
    grid = spark.range(closed).select(
        F.date_format(F.lit(str(today)).cast("timestamp_ntz")
                      + F.make_dt_interval(mins=F.col("id") * minutes), "HH:mm").alias("hm"))
    measures = [f"users_{k}" for k in offsets] + [f"views_{k}" for k in offsets]
    return (grid.join(wide, "hm", "left")
            .select("hm", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures]))


COMPARED_DAYS = {"today": 0, "yesterday": 1, "week_ago": 7}


def intraday_dashboard(feed: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """Today's closed buckets beside the same clock times yesterday and a week ago, in total and by OS and source:
    ``hm, dimension, dimension_value, metric, today, yesterday, week_ago``.

    Metrics are users, views, likes, ctr (null without views) and new_users, whose earliest row of the whole log lies in the bucket. A slice seen in any
    compared bucket has a row for each; counts without rows are 0.

    Rows are first summed per bucket, user and attributes. Only users whose first row lies in a compared bucket enter the join."""
    yesterday, end = monitoring_window(as_of, minutes)
    today = yesterday + dt.timedelta(days=1)
    compared = F.lit(False)
    for back in COMPARED_DAYS.values():
        compared = compared | time_range("time", today - dt.timedelta(days=back), end - dt.timedelta(days=back))
    bucket = {"back": F.datediff(F.lit(str(today.date())).cast("date"), event_date("time")), "hm": hour_minute(time_bucket("time", minutes))}
    per_user = feed.where(compared).groupBy("user_id", "os", "source", *[c.alias(name) for name, c in bucket.items()]).agg(
        F.count_if(action_is("view")).alias("views"), F.count_if(action_is("like")).alias("likes"), F.min("time").alias("time"))
    # rows after the last compared bucket cannot be the first of a user seen in one
    firsts = feed.where(time_range("time", None, end)).groupBy("user_id").agg(F.min("time").alias("time")).where(compared)
    slices = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("dimension_value"))
                                 for name, value in {"all": F.lit("all"), "os": F.col("os"), "source": F.col("source")}.items()]))
    keys = ["dimension", "dimension_value", "hm", "back"]
    counts = materialize(
        per_user.join(firsts.withColumn("new", F.lit(True)), ["user_id", "time"], "left")
        .select("user_id", "hm", "back", "views", "likes", "new", slices.alias("of")).select("*", "of.*")
        .groupBy(*keys, "user_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.count("new").alias("new"))
        .groupBy(*keys).agg(F.count("user_id").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                            F.count_if(F.col("new") > 0).alias("new_users")))
    # every slice has a row for each closed bucket, and the total has them even without any rows
    clock = [(today + dt.timedelta(minutes=m)).strftime("%H:%M") for m in range(0, int((end - today).total_seconds()) // 60, minutes)]
    total = feed.sparkSession.range(1).select(F.lit("all").alias("dimension"), F.lit("all").alias("dimension_value"))
    empty = counts.select("dimension", "dimension_value").unionByName(total).distinct().withColumn(
        "hm", F.explode(F.array(*map(F.lit, clock)).cast("array<string>")))
    on = lambda back, column: F.coalesce(F.sum(F.when(F.col("back") == back, F.col(column))), F.lit(0)).cast("double")
    metrics = ["users", "views", "likes", "new_users"]
    wide = counts.unionByName(empty, allowMissingColumns=True).groupBy("hm", "dimension", "dimension_value").agg(
        *[on(back, m).alias(f"{m}_{day}") for m in metrics for day, back in COMPARED_DAYS.items()])
    values = {m: [F.col(f"{m}_{day}") for day in COMPARED_DAYS] for m in metrics}
    values["ctr"] = [ratio(f"likes_{day}", f"views_{day}") for day in COMPARED_DAYS]
    return wide.select("hm", "dimension", "dimension_value", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), *[c.alias(day) for c, day in zip(columns, COMPARED_DAYS)]) for m, columns in values.items()])))


def first_seen(feed: DataFrame) -> DataFrame:
    """Each user's earliest feed time and the source of that row (ties: smallest source)."""
    by_source = feed.groupBy("user_id", "source").agg(F.min("time").alias("time"), F.max("time").alias("last_time"))
    return by_source.groupBy("user_id").agg(F.min(F.struct("time", "source")).alias("first"),
                                            F.max("last_time").alias("last_time"))


def new_users_daily(feed: DataFrame) -> DataFrame:
    """New users per date of their first feed row."""
    return (feed.groupBy("user_id").agg(F.min("time").alias("t0"))
            .groupBy(event_date("t0").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("new_users")))


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date, users in both the feed and the messenger (as senders) against users of only one,
    with their feed rows and sent messages."""
    f = feed.groupBy(event_date("time").alias("event_date"), "user_id").agg(
        F.count(F.lit(1)).alias("feed_rows"))
    m = messages.groupBy(event_date("time").alias("event_date"), "user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"))
    both = f.join(m, ["event_date", "user_id"], "full")
    segment = (F.when(F.col("feed_rows").isNotNull() & F.col("messages_sent").isNotNull(), "both")
               .when(F.col("feed_rows").isNotNull(), "feed_only").otherwise("messenger_only"))
    return (both.groupBy("event_date", segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("feed_rows"), F.lit(0)).alias("feed_rows"),
                 F.coalesce(F.sum("messages_sent"), F.lit(0)).alias("messages_sent")))


FEED, MESSENGER = 1, 2


def service_overlap_profile(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users of both feed and messenger (as senders) against users of only one, over both whole logs, in total and by OS and source:
    ``dimension, dimension_value, segment, users, feed_rows, messages_sent``.

    Each log is read once and summed per user and attributes. The services of a user are a bit mask, merged over all their rows, so
    the segment belongs to the user whatever the slice; a user seen with two values counts under both."""
    keys = ["user_id", "os", "source"]
    count = lambda log, name, other, bit: log.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).withColumns({other: F.lit(0), "service": F.lit(bit)})
    rows = count(feed, "feed_rows", "messages_sent", FEED).unionByName(count(messages, "messages_sent", "feed_rows", MESSENGER))
    services = F.bit_or("service").over(Window.partitionBy("user_id"))
    segment = F.when(services == FEED | MESSENGER, "both").when(services == FEED, "feed_only").otherwise("messenger_only")
    slices = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("dimension_value"))
                                 for name, value in {"all": F.lit("all"), "os": F.col("os"), "source": F.col("source")}.items()]))
    totals = [F.sum(c).alias(c) for c in ("feed_rows", "messages_sent")]
    # the window has put a user's rows into one task, so the sum per user and slice needs no shuffle
    per_user = rows.withColumn("segment", segment).select("user_id", "segment", "feed_rows", "messages_sent", slices.alias("of")).groupBy(
        "user_id", "of", "segment").agg(*totals)
    return per_user.groupBy("of.dimension", "of.dimension_value", "segment").agg(F.count(F.lit(1)).alias("users"), *totals)


def activation_report(registrations: DataFrame, feed: DataFrame, messages: DataFrame, start, first_days: int = 7, stay_days: int = 30) -> DataFrame:
    """Per week of registration (from ``start`` on) and acquisition source: users registered, those who viewed, liked and messaged in
    their first ``first_days`` days, and those with any activity ``stay_days`` days or more after registration.

    The logs are first reduced to what each user did on each day, so repeated rows and very active users cost nothing in the
    join with the registrations. Users without rows count as registered; users without a registration are left out."""
    since = F.col("time") >= F.lit(str(start)).cast("timestamp_ntz")
    did = lambda log, viewed, liked, messaged: log.where(since).groupBy("user_id", event_date("time").alias("day")).agg(
        F.max(viewed).alias("viewed"), F.max(liked).alias("liked"), F.max(messaged).alias("messaged"))
    no = F.lit(False)
    days = did(feed, action_is("view"), action_is("like"), no).unionByName(did(messages, no, no, F.lit(True)))
    new = registrations.where(F.col("registered_on") >= F.lit(str(start)).cast("date"))
    age = F.datediff("day", "registered_on")
    at_first = age.between(0, first_days - 1)
    flag = lambda condition: F.coalesce(F.max(condition), no)
    users = new.join(days, "user_id", "left").groupBy("user_id", "registered_on", "source").agg(
        *[flag(F.col(c) & at_first).alias(c) for c in ("viewed", "liked", "messaged")], flag(age >= stay_days).alias("stayed"))
    return users.groupBy(week_start("registered_on").alias("week_start"), "source").agg(
        F.count(F.lit(1)).alias("registered"), *[F.count_if(c).alias(c) for c in ("viewed", "liked", "messaged", "stayed")])


def audience_lifecycle(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Weekly feed audience ``(week_start, status, num_users)``: 'retained' users were active the week before too, 'first_time' ones registered
    this week, other active users are 'returning', and 'gone' ones, a negative count, were active only the week before."""
    by_week = Window.partitionBy("user_id").orderBy("week")
    weeks = user_weeks(feed).withColumns({"before": F.lag("week").over(by_week), "after": F.lead("week").over(by_week)})
    weeks = weeks.join(registrations.select("user_id", week_start("registered_on").alias("registered")), "user_id", "left")
    status = (F.when(F.col("before") == F.date_sub("week", 7), "retained").when(F.col("registered") == F.col("week"), "first_time").otherwise("returning"))
    next_week = F.date_add("week", 7)
    left = F.when(F.col("after").isNull() | (F.col("after") != next_week), F.lit("gone"))
    rows = weeks.select(F.inline(F.array(F.struct(F.col("week").alias("week_start"), status.alias("status")),
                                         F.struct(next_week.alias("week_start"), left.alias("status"))))).where("status is not null")
    counts = materialize(rows.groupBy("week_start", "status").agg(F.count(F.lit(1)).alias("n")))
    last = counts.where("status != 'gone'").agg(F.max("week_start")).scalar()
    return counts.where(F.col("week_start") <= last).select(
        "week_start", "status", F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).alias("num_users"))


def top_posts_by_city(feed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` posts per city by views (ties: smaller post id) with their share of the city's
    views; cities compare exactly as stored."""
    views = feed.where(action_is("view") & F.col("city").isNotNull())
    return top_items_per_group(views, "city", "post_id", k).select(
        "city", "rank", "post_id", F.col("n").alias("views"), "share")


def segment_preferences(feed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` posts by views (ties: smaller post id) in each age band, OS and country, with their share of the
    segment's views. Values compare exactly as stored; a null one is no segment."""
    segments = {"age_band": (F.floor(F.col("age") / 10) * 10).cast("long"), "os": F.col("os"), "country": F.col("country")}
    views = feed.where(action_is("view")).select("post_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment"))
        for name, value in segments.items()])).alias("of")).where("of.segment is not null")
    return top_items_per_group(views, "of", "post_id", k).select(
        "of.dimension", "of.segment", "rank", "post_id", F.col("n").alias("views"), "share")


def cohort_retention(feed: DataFrame) -> DataFrame:
    """Weekly cohort retention: for each first-seen week and each offset up to the log's last
    week, the cohort's users active that many weeks later (0 included) and their share."""
    weeks = user_weeks(feed).withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = (weeks.select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = active.where(F.col("week_offset") == 0).select(
        "cohort_week", F.col("active_users").alias("cohort_users"))
    last = active.agg(F.max(F.expr("date_add(cohort_week, 7 * week_offset)")).alias("_last"))
    grid = (sizes.withColumn("_last", last.select("_last").scalar())
            .select("cohort_week", "cohort_users", F.explode(F.sequence(
                F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int"))).alias("week_offset")))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int").alias("week_offset"),
                    "cohort_users",
                    F.coalesce(F.col("active_users"), F.lit(0)).alias("active_users"),
                    ratio(F.coalesce(F.col("active_users"), F.lit(0)), "cohort_users").alias("retention")))


def campaign_retention(feed: DataFrame, days: int = 30) -> DataFrame:
    """Users by acquisition source and first date, and how many have a feed row ``days`` or more
    days after their first date."""
    firsts = first_seen(feed).select(
        F.col("first.source").alias("source"), event_date("first.time").alias("first_date"),
        (event_date("last_time") >= F.date_add(event_date("first.time"), days)).alias("kept"))
    return (firsts.groupBy("source", "first_date")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("kept").alias("retained"))
            .select("source", "first_date", "users", "retained",
                    ratio("retained", "users").alias("share")))


def audience_drop(feed: DataFrame, day, days: int = 7) -> DataFrame:
    """Segments (os, country) ranked by daily active users lost on ``day`` against their mean over
    the previous ``days`` days, missing days counting as 0. Ties share a rank.

    Ranks come from the distributed rank operator, not from a window over all segments."""
    day = as_date(day)
    start = day - dt.timedelta(days=days)
    seg = ["os", "country"]
    dau = (feed.where(date_window("time", start, day))
           .groupBy(*seg, event_date("time").alias("d"))
           .agg(F.count_distinct("user_id").alias("dau")))
    is_day = F.col("d") == F.lit(str(day)).cast("date")
    per_seg = dau.groupBy(*seg).agg(
        F.coalesce(F.sum(F.when(is_day, F.col("dau"))), F.lit(0)).alias("dau"),
        (F.coalesce(F.sum(F.when(~is_day, F.col("dau"))), F.lit(0)) / F.lit(float(days))).alias("prev_mean"))
    per_seg = per_seg.withColumn("drop", F.col("prev_mean") - F.col("dau"))
    counts = per_seg.groupBy(F.col("drop").alias("v")).agg(F.count(F.lit(1)).alias("c")).withColumn("_k", F.lit(0))
    total = counts.agg(F.sum("c")).scalar()
    ranked = mid_ranks(counts, ["_k"], single_key=True)
    # Ascending mid-rank r of a tie group of size c: r + (c - 1) / 2 positions are <= v.
    at_most = F.col("rank") + (F.col("c") - 1) / 2
    ranks = (ranked.withColumn("_n", total)
             .select(F.col("v").alias("drop"), (F.col("_n") - at_most + 1).cast("int").alias("drop_rank")))
    return (per_seg.join(ranks, "drop")
            .select(*seg, F.col("dau").cast("long").alias("dau"), "prev_mean", "drop", "drop_rank"))


def approx_daily_active_users(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per (date, action) and per date for the whole app (action
    null), with HyperLogLog++ sketches merged map-side; capped by the slice's row count."""
    g = actions.groupingSets([["event_date", "action"], ["event_date"]], "event_date", "action").agg(
        F.approx_count_distinct("user_id", rsd).alias("_est"), F.count(F.lit(1)).alias("_rows"))
    return g.select("event_date", "action", F.least("_est", "_rows").cast("long").alias("users"))
