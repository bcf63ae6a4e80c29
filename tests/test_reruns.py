"""Jobs run a second time on changed input, made up for the test: late rows count and old rows go."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.jobs import monitoring, product, quality, streams
from feedlens.operators.aggregates import histogram
from feedlens.plans import experiments as X
from feedlens.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

DAY = dt.datetime(2026, 4, 20)


def view(user, time, action="view"):
    return (user, 1, action, time, 1, 20, "c", None, "iOS", "ads", 1)


def message(user, receiver, time):
    return (user, receiver, time, 1, 20, "c", None, "iOS", "ads", 1)


def write(spark, folder, feed, messages, mode="append"):
    for name, rows, schema in (("feed_actions", feed, FEED_ACTIONS), ("message_actions", messages, MESSAGE_ACTIONS)):
        if rows or mode == "overwrite":
            spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="feedlens-rerun-")


def test_a_finished_backfill_counts_late_rows(spark, folder):
    write(spark, folder, [view(1, DAY)], [message(1, 2, DAY), message(2, 1, DAY)])
    run = lambda: product.daily_report_backfill(spark, folder, DAY.date(), DAY.date(), report_location=f"{folder}-out")
    views = lambda: run().where("dimension = 'os'").agg(F.sum("views")).first()[0]
    assert views() == 1
    write(spark, folder, [view(1, DAY)] * 4, [])
    assert views() == 5


def test_a_day_without_rows_loses_its_old_report(spark, folder):
    write(spark, folder, [view(1, DAY)], [message(1, 2, DAY), message(2, 1, DAY)])
    run = lambda d: product.daily_report_etl(spark, d, DAY.date(), report_location=f"{folder}-out").count()
    assert run(folder) > 0
    write(spark, f"{folder}-empty", [], [], "overwrite")
    assert run(f"{folder}-empty") == 0
    assert spark.read.parquet(f"{folder}-out").count() == 0


def test_the_report_table_stores_exactly_the_report(spark, folder):
    other = DAY + dt.timedelta(days=2)
    write(spark, folder, [view(1, DAY), view(1, other)], [message(a, 3 - a, t) for a in (1, 2) for t in (DAY, other)])
    report = product.daily_report_backfill(spark, folder, DAY.date(), other.date(), report_location=f"{folder}-out").count()
    stored = spark.read.parquet(f"{folder}-out")
    assert report == stored.count() == stored.where("dimension is not null").count() > 0
    assert {str(r.event_date) for r in stored.select("event_date").distinct().collect()} == {str(DAY.date()), str(other.date())}


def test_reloading_mended_logs_leaves_no_old_outcome(spark, folder):
    write(spark, f"{folder}/a", [view(1, DAY), view(1, DAY), view(2, DAY, "share")], [message(1, 2, DAY)])
    write(spark, f"{folder}/b", [view(1, DAY)], [message(1, 2, DAY)])
    load = lambda part: {(r.table_name, r.outcome): r.rows for r in quality.load_action_logs(spark, f"{folder}/{part}", output=f"{folder}/out").collect()}
    assert len(load("a")) == 4
    assert load("b") == {("feed_actions", "clean"): 1, ("message_actions", "clean"): 1}


def test_a_spike_at_the_end_of_one_file_is_alerted_after_the_next(spark, folder):
    at = lambda k: DAY + dt.timedelta(minutes=15 * k)
    calm = [view(u, at(k)) for k in range(12) for u in range(2 + k % 2)]
    write(spark, folder, calm + [view(u, at(12)) for u in range(60)], [message(1, 2, at(k)) for k in range(13)])
    streams.metric_alert_stream(spark, folder, location=f"{folder}-out")
    write(spark, folder, [view(u, at(13)) for u in range(2)], [message(1, 2, at(13))])
    found = {(r.metric, r.ts) for r in streams.metric_alert_stream(spark, folder, location=f"{folder}-out").collect()}
    wanted = {(r.metric, r.ts) for r in monitoring.anomaly_backtest(spark, folder).where("is_alert").collect()}
    assert found == wanted and ("views", at(12)) in wanted


def test_every_promised_test_has_a_row(spark):
    units = spark.createDataFrame([(g, u, 1 + u % 2, 4, (1 + u % 2) / 4) for g in (1, 2) for u in range(5)],
                                  "exp_group int, user_id long, likes long, views long, ctr double")
    tests = X.experiment_metric_tests(units, [0, 1, 2, 3, 4])
    assert tests.count() == 60 and tests.where("n_a = 5 and n_b = 5").count() == 6
    assert X.linearization_comparison(units, [(0, 3), (1, 2)]).count() == 4


def test_histogram_keeps_values_on_an_edge_in_the_bin_that_begins_there(spark):
    rows = spark.createDataFrame([(1, k / 100) for k in range(101)], "g int, v double")
    placed = histogram(rows, "v", ["g"], 50).collect()
    for r in placed:
        inside = [k for k in range(101) if (r.bin_low <= k / 100 < r.bin_high) or (r.bin == 50 and k == 100)]
        assert r.users == len(inside)
