"""Streams fed in several files, with late rows and a restart, equal the batch jobs."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from feedlens.jobs import monitoring, product, streams
from feedlens.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS


def _rows(day0, days, seed):
    # Made-up feed and message rows for the test, including odd actions and null attributes.
    rnd = random.Random(seed)
    feed, msgs = [], []
    for i in range(days * 150):
        t = day0 + dt.timedelta(minutes=rnd.randint(0, days * 24 * 60 - 1), seconds=rnd.randint(0, 59))
        u = rnd.randint(1, 40)
        act = rnd.choice(["view", "view", "view", "like", "View", " like"])
        gender = None if u == 7 else u % 2
        feed.append((u, rnd.randint(1, 9), act, t, gender, 20 + u % 5, "c", None, "iOS" if u % 3 else "Android", "ads", u % 5))
        if i % 2 == 0:
            msgs.append((u, rnd.choice([0, rnd.randint(1, 40)]), t, gender, 20 + u % 5, "c", None, "iOS", "ads", u % 5))
    return feed, msgs


def _write(spark, folder, name, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_streams_equal_batch_after_restart_and_late_rows(spark):
    data = tempfile.mkdtemp(prefix="feedlens-stream-")
    day0 = dt.datetime(2026, 4, 20)
    feed, msgs = _rows(day0, 4, 1)
    cut = day0 + dt.timedelta(days=2)
    early_f = [r for r in feed if r[3] < cut]
    early_m = [r for r in msgs if r[2] < cut]
    late_f = [r for r in feed if r[3] >= cut]
    late_m = [r for r in msgs if r[2] >= cut]
    # Late rows: a day old when they arrive with the second file.
    late_f += [(3, 1, "view", day0 + dt.timedelta(hours=30), 1, 23, "c", None, "iOS", "ads", 3)] * 2
    late_m += [(3, 0, day0 + dt.timedelta(hours=30), 1, 23, "c", None, "iOS", "ads", 3)]
    _write(spark, data, "feed_actions", early_f, FEED_ACTIONS, 1)
    _write(spark, data, "message_actions", early_m, MESSAGE_ACTIONS, 1)
    out = tempfile.mkdtemp(prefix="feedlens-stream-out-")
    streams.stream_daily_report(spark, data, location=f"{out}/report")
    streams.stream_bucket_metrics(spark, data, location=f"{out}/buckets")
    streams.metric_alert_stream(spark, data, location=f"{out}/alerts")
    # Restart with the rest of the data.
    _write(spark, data, "feed_actions", late_f, FEED_ACTIONS, 2)
    _write(spark, data, "message_actions", late_m, MESSAGE_ACTIONS, 2)
    report = streams.stream_daily_report(spark, data, location=f"{out}/report")
    batch = product.daily_report_backfill(spark, data, dt.date(2026, 4, 20), dt.date(2026, 4, 23),
                                          report_location=f"{out}/batch")
    assert sorted(report.collect(), key=repr) == sorted(batch.collect(), key=repr)
    series = streams.stream_bucket_metrics(spark, data, location=f"{out}/buckets")
    want = monitoring.anomaly_backtest(spark, data).select("metric", "ts", "value")
    assert sorted(series.collect(), key=repr) == sorted(want.collect(), key=repr)
    alerts = streams.metric_alert_stream(spark, data, location=f"{out}/alerts")
    flagged = monitoring.anomaly_backtest(spark, data).where("is_alert")
    newest = want.groupBy("metric").agg(F.max("ts").alias("newest"))
    expect = flagged.join(newest, "metric").where(F.col("ts") < F.col("newest")).select("metric", "ts")
    assert sorted(alerts.select("metric", "ts").collect(), key=repr) == sorted(expect.collect(), key=repr)
    assert os.path.isdir(out)


def test_sketched_stream_users_are_close(spark):
    data = tempfile.mkdtemp(prefix="feedlens-stream-approx-")
    feed, msgs = _rows(dt.datetime(2026, 4, 20), 2, 7)
    _write(spark, data, "feed_actions", feed, FEED_ACTIONS, 1)
    _write(spark, data, "message_actions", msgs, MESSAGE_ACTIONS, 1)
    out = tempfile.mkdtemp(prefix="feedlens-stream-approx-out-")
    approx = {(r.metric, r.ts): r.value for r in
              streams.stream_bucket_metrics(spark, data, location=out, exact_users=False).collect()}
    exact = {(r.metric, r.ts): r.value for r in
             monitoring.anomaly_backtest(spark, data).select("metric", "ts", "value").collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        if k[0] in ("users_feed", "num_users"):
            assert abs(approx[k] - v) <= 2
        else:
            assert approx[k] == v
