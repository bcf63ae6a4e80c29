"""Logs that stop delivering, on rows made up for the test."""

import datetime as dt
import tempfile

from feedlens.jobs import monitoring, streams
from feedlens.plans import monitoring as M
from feedlens.sinks.outbox import read_outbox
from oracle import compare, duck
from test_reruns import message, view, write

START = dt.datetime(2026, 4, 25)


def at(bucket, second=0):
    return START + dt.timedelta(minutes=15 * bucket, seconds=second)


def test_a_silent_bucket_alerts(spark):
    series = spark.createDataFrame([("views", at(k), float(n)) for k, n in enumerate([10, 12, 11, 13, 12, 14, 13])], "metric string, ts timestamp_ntz, value double")
    judged = M.silent_backtest(M.with_silent_buckets(series, START, at(8), metrics=["views", "ctr"])).collect()
    assert [(r.metric, r.ts, r.value, r.silent) for r in judged if r.is_alert] == [("views", at(7), 0.0, True)]
    assert all(r.value is None and r.silent for r in judged if r.metric == "ctr") and len(judged) == 16


def test_alert_job_delivers_the_newest_silent_bucket_once(spark):
    folder = tempfile.mkdtemp(prefix="feedlens-outage-")
    write(spark, folder, [view(u, at(k)) for k in range(9) for u in range(9 + k % 2)], [message(u, 9, at(k)) for k in range(10) for u in range(9 + k % 2)])
    for _ in range(2):
        found = monitoring.outage_alert_job(spark, folder, as_of=at(10, 30), outbox_location=f"{folder}/outbox")
    start, end = M.monitoring_window(at(10, 30))
    assert found.count() == 6 * int((end - start).total_seconds() // 900)
    alerts = read_outbox(spark, f"{folder}/outbox").select("metric", "ts", "value").collect()
    assert {tuple(r) for r in alerts} == {(m, at(9), 0.0) for m in ("users_feed", "views")} and len(alerts) == 2


def test_stream_judges_a_stopped_log_by_the_other_one(spark):
    folder = tempfile.mkdtemp(prefix="feedlens-outage-")
    run = lambda: streams.outage_alert_stream(spark, folder, start=START.date(), location=f"{folder}-out")
    sql = monitoring.OUTAGE_ALERT_STREAM_SQL.replace("2026-03-02", "2026-04-25")
    both = lambda buckets: ([view(u, at(k)) for k in buckets for u in range(9 + k % 2)], [message(u, 9, at(k)) for k in buckets for u in range(9 + k % 2)])
    write(spark, folder, *both(range(9)))
    assert run().count() == 0
    # the feed stops, messages go on: its silent buckets are judged without any row of its own
    write(spark, folder, [], both(range(9, 13))[1])
    stopped = run()
    compare(stopped, duck(folder), sql)
    assert ("views", at(9)) in {(r.metric, r.ts) for r in stopped.collect()}
    # late rows fill the gap and withdraw the alerts, and the messages stop in their turn
    write(spark, folder, both(range(9, 20))[0], [])
    mended = run()
    compare(mended, duck(folder), sql)
    assert {r.metric for r in mended.collect()} == {"num_users", "num_messages"}
    assert run().exceptAll(mended).count() == 0
