"""Side effects and laws of the jobs: idempotent day replacement, restartable backfill, keyed
outbox merges, report texts, profiles and invariants of the weekly audience."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from feedlens.jobs import audience, monitoring, product, quality
from feedlens.plans import product as P
from feedlens.session import job_dir
from feedlens.sinks import outbox


def _fresh(spark, name):
    return job_dir(spark, f"tests/{name}", uuid.uuid4().hex[:8])


def test_etl_rerun_keeps_one_copy(spark, sf001):
    loc = _fresh(spark, "etl")
    first = product.daily_report_etl(spark, sf001, report_location=loc).collect()
    product.daily_report_etl(spark, sf001, dt.date(2026, 4, 25), report_location=loc)
    again = product.daily_report_etl(spark, sf001, report_location=loc).collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)
    stored = spark.read.parquet(loc)
    assert stored.select("event_date").distinct().count() == 2


def test_backfill_resumes_after_a_stop(spark, sf001):
    loc = _fresh(spark, "backfill")
    # A first run that stopped after the first week.
    product.daily_report_backfill(spark, sf001, dt.date(2026, 3, 2), dt.date(2026, 3, 8), report_location=loc)
    full = product.daily_report_backfill(spark, sf001, report_location=loc)
    clean = product.daily_report_backfill(spark, sf001, report_location=_fresh(spark, "backfill_clean"))
    assert sorted(full.collect(), key=repr) == sorted(clean.collect(), key=repr)
    per_day = full.groupBy("event_date", "dimension").agg(F.sum("views").alias("v"))
    assert per_day.groupBy("event_date").agg(F.countDistinct("v").alias("k")).where("k > 1").count() == 0


def test_dimension_totals_agree(spark, sf001):
    rep = product.daily_dimension_report(spark, sf001)
    tot = rep.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in P.REPORT_MEASURES]).collect()
    assert len({tuple(r[c] for c in P.REPORT_MEASURES) for r in tot}) == 1
    assert tot[0]["messages_sent"] == tot[0]["messages_received"]


def test_per_user_example_inner_and_full(spark):
    day = dt.date(2026, 4, 26)
    t = dt.datetime(2026, 4, 26, 10)
    # Feed and message rows made up for the test: five users on one day.
    feed = spark.createDataFrame(
        [(1, 10, "view", t, 0, 20, "c", "x", "iOS", "ads", 1), (1, 11, "view", t, 0, 20, "c", "x", "iOS", "ads", 1),
         (1, 10, "like", t, 0, 20, "c", "x", "iOS", "ads", 1), (2, 10, "view", t, 1, 30, "c", "x", "iOS", "ads", 1),
         (4, 12, "view", t, 1, 40, "c", "x", "Android", "ads", 1)],
        "user_id long, post_id long, action string, time timestamp_ntz, gender int, age int, country string, "
        "city string, os string, source string, exp_group int")
    msgs = spark.createDataFrame(
        [(1, 2, t, 0, 20, "c", "x", "iOS", "ads", 1), (1, 2, t, 0, 20, "c", "x", "iOS", "ads", 1),
         (1, 3, t, 0, 20, "c", "x", "iOS", "ads", 1), (2, 1, t, 1, 30, "c", "x", "iOS", "ads", 1),
         (5, 1, t, 1, 50, "c", "x", "iOS", "ads", 1)],
        "user_id long, receiver_id long, time timestamp_ntz, gender int, age int, country string, city string, "
        "os string, source string, exp_group int")
    cols = ["user_id", "views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    inner = P.user_activity_daily(P.user_feed_daily(feed, day), P.user_message_daily(msgs, day))
    got = {tuple(r[c] for c in cols) for r in inner.collect()}
    assert got == {(1, 2, 1, 2, 3, 2, 2), (2, 1, 0, 2, 1, 1, 1), (4, 1, 0, 0, 0, 0, 0)}
    full = P.user_activity_daily(P.user_feed_daily(feed, day), P.user_message_daily(msgs, day, how="full", feed=feed))
    got = {tuple(r[c] for c in cols) for r in full.collect()}
    assert (3, 0, 0, 1, 0, 1, 0) in got and (5, 0, 0, 0, 1, 0, 1) in got and len(got) == 5


def test_weekly_audience_example_and_laws(spark, sf001):
    weeks = {1: dt.datetime(2024, 1, 1), 2: dt.datetime(2024, 1, 8), 3: dt.datetime(2024, 1, 15)}
    # Activity made up for the test: three users over three weeks.
    rows = [(1, weeks[w]) for w in (1, 2, 3)] + [(2, weeks[1]), (2, weeks[3]), (3, weeks[2])]
    feed = spark.createDataFrame(rows, "user_id long, time timestamp_ntz")
    got = {(r.this_week, r.status): r.num_users for r in P.weekly_audience(feed).collect()}
    d = {k: v.date() for k, v in weeks.items()}
    assert got == {(d[1], "new"): 2, (d[2], "new"): 1, (d[2], "retained"): 1, (d[2], "gone"): -1,
                   (d[3], "new"): 1, (d[3], "retained"): 1, (d[3], "gone"): -1,
                   (dt.date(2024, 1, 22), "gone"): -2}
    wa = {(r.this_week, r.status): r.num_users for r in product.weekly_audience(spark, sf001).collect()}
    active = {r.w: r.n for r in P.user_weeks(spark.read.parquet(f"{sf001}/feed_actions.parquet"))
              .groupBy(F.col("week").alias("w")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for (w, s), _ in wa.items():
        if s == "new":
            assert wa.get((w, "new"), 0) + wa.get((w, "retained"), 0) == active[w]
            prev = w - dt.timedelta(days=7)
            if prev in active:
                assert wa.get((w, "retained"), 0) - wa.get((w, "gone"), 0) == active[prev]


def test_new_users_sum_to_distinct_users(spark, sf001):
    total = audience.new_users_daily(spark, sf001).agg(F.sum("new_users")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/feed_actions.parquet").select("user_id").distinct().count()


def test_bucket_gaps_law(spark, sf001):
    gaps = monitoring.bucket_gap_report(spark, sf001).groupBy("log").count().collect()
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    seen = feed.select(F.window("time", "15 minutes").start.alias("b")).distinct().count()
    assert {r.log: r["count"] for r in gaps}["feed"] + seen == 5376


def test_outbox_merge_is_idempotent(spark):
    loc = _fresh(spark, "outbox")
    ts = dt.datetime(2026, 4, 26, 12)
    # Alert rows made up for the test.
    rows = spark.createDataFrame([("alert", ts, "views", 1.0, "a"), ("alert", ts, "likes", 2.0, "b")],
                                 "kind string, ts timestamp_ntz, metric string, value double, text string")
    outbox.merge_outbox(spark, loc, rows)
    outbox.merge_outbox(spark, loc, rows)
    assert outbox.read_outbox(spark, loc).count() == 2
    newer = spark.createDataFrame([("alert", ts, "views", 3.0, "c")], rows.schema)
    outbox.merge_outbox(spark, loc, newer)
    got = {r.metric: r.value for r in outbox.read_outbox(spark, loc).collect()}
    assert got == {"views": 3.0, "likes": 2.0}


def test_alert_replay_keeps_one_row_per_key(spark, sf001):
    merged = monitoring.alert_outbox_merge(spark, sf001)
    backtest = monitoring.anomaly_backtest(spark, sf001).where("is_alert")
    assert merged.count() == merged.select("kind", "ts", "metric").distinct().count() == backtest.count()


def test_feed_report_writes_one_outbox_row(spark, sf001):
    loc = _fresh(spark, "report_outbox")
    first = product.feed_kpi_report(spark, sf001, outbox_location=loc)
    product.feed_kpi_report(spark, sf001, outbox_location=loc)
    box = outbox.read_outbox(spark, loc).collect()
    assert len(box) == 1 and box[0].text.startswith("Feed report for 26-04-2026")
    assert first.count() == 8


def test_profile_counts(spark, sf001):
    prof = quality.profile_table(spark, sf001)
    feed = prof.where("table_name = 'feed_actions'").collect()
    assert {r.column_name: r.spark_type for r in feed}["time"] == "timestamp_ntz"
    n = spark.read.parquet(f"{sf001}/feed_actions.parquet").count()
    assert all(r.rows == n for r in feed)
    assert {r.column_name: r.non_null for r in feed}["user_id"] == n


def test_approximate_dau_within_bounds(spark, sf001):
    approx = audience.approx_daily_active_users(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{sf001}/message_actions.parquet")
    exact = P.unified_actions(feed, msgs)
    per_action = exact.groupBy("event_date", "action").agg(F.countDistinct("user_id").alias("exact"),
                                                           F.count(F.lit(1)).alias("rows"))
    per_day = exact.groupBy("event_date").agg(F.countDistinct("user_id").alias("exact"),
                                              F.count(F.lit(1)).alias("rows")).withColumn("action", F.lit(None).cast("string"))
    want = per_action.unionByName(per_day)
    joined = approx.join(want, [approx.event_date == want.event_date, approx.action.eqNullSafe(want.action)], "full")
    rows = joined.collect()
    assert all(r.users is not None and r.exact is not None for r in rows)
    for r in rows:
        assert r.users <= r.rows
        assert abs(r.users - r.exact) <= (2 if r.exact < 40 else 0.05 * r.exact)


def test_alert_messages_match_brute_force(spark, sf001):
    rows = monitoring.anomaly_backtest(spark, sf001).orderBy("metric", "ts").collect()
    previous, want = {}, {}
    for r in rows:
        prev = previous.get(r.metric)
        if r.is_alert:
            dev = None if prev in (None, 0) else (1 - r.value / prev) * 100
            want[(r.metric, r.ts)] = (r.value, prev, dev)
        previous[r.metric] = r.value
    got = {(r.metric, r.ts): r for r in monitoring.alert_messages(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (value, prev, dev) in want.items():
        g = got[k]
        assert g.value == value and g.previous == prev
        assert (g.deviation_pct is None and dev is None) or abs(g.deviation_pct - dev) < 1e-9
        assert k[0] in g.text and g.text


def test_kpi_report_text_has_a_line_per_kpi(spark, sf001):
    text = product.kpi_report_text(spark, sf001).first().text
    lines = text.split("\n")
    assert lines[0] == "Feed report for 26-04-2026"
    assert [ln.split(":")[0] for ln in lines[1:]] == P.KPIS


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from feedlens.plans import audience as A
    from feedlens.plans import experiments as X
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{sf001}/message_actions.parquet")
    day = dt.date(2026, 4, 26)

    def results(f, m):
        units = X.user_ctr(f, dt.date(2026, 3, 9), dt.date(2026, 3, 15), [1, 2])
        return [
            P.daily_report(f, m, day).collect(),
            P.weekly_audience(f).collect(),
            A.top_posts_by_city(f).collect(),
            X.bucket_metrics(units).collect(),
            X.poisson_bootstrap(units, replicates=20).collect(),
        ]

    one = results(feed.repartition(1), msgs.repartition(1))
    many = results(feed.repartition(13), msgs.repartition(13))
    for a, b in zip(one, many):
        assert sorted(a, key=repr) == sorted(b, key=repr)
