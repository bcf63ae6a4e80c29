"""Recommendations against scoring every post for every user, on likes made up for the test."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from feedlens.jobs import audience
from feedlens.plans import recommendations as R
from feedlens.sinks.outbox import read_outbox


def test_best_new_posts_equal_scoring_every_post(spark):
    rng = random.Random(81)
    taste = {u: u % 3 for u in range(40)}
    seen = {(u, p) for u in range(40) for p in range(30) if rng.random() < 0.3} | {(0, p) for p in range(30)} | {(1, p) for p in range(25)}
    likes = {(u, p) for u, p in seen if rng.random() < (0.6 if p % 3 == taste[u] else 0.1)}
    users = [(u, t) for u, t in taste.items() if any(u == v for v, _ in likes)]
    frame = lambda rows: spark.createDataFrame(sorted(rows), "user_id long, post_id long")
    tastes = spark.createDataFrame(users, "user_id long, taste int")
    found = R.best_new_posts(tastes, R.ranked_posts(frame(likes), tastes), frame(seen)).collect()
    overall, own = Counter(p for _, p in likes), Counter((taste[u], p) for u, p in likes)
    expected = set()
    for user, t in users:
        new = sorted((p for p in overall if (user, p) not in seen), key=lambda p: (-round(own[t, p] + 20 * overall[p] / len(likes), 9), p))
        expected |= {(user, rank, p) for rank, p in enumerate(new[:10], 1)}
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_means_of_popular_posts_are_made_in_parts(spark, monkeypatch):
    """Tasks are sized by their likes, and no task sums over all who like the same post."""
    monkeypatch.setattr(R, "ROWS_AT_ONCE", 50)
    likes = {(u, 0) for u in range(1000)} | {(u, 1 + u % 7) for u in range(0, 1000, 3)}
    frame = spark.createDataFrame(sorted(likes), "user_id long, post_id long")
    vectors = spark.createDataFrame([(p, float(p), 1.0 - p) for p in range(8)], "post_id long, a double, b double")
    means = R.linked_means(frame, vectors, "post_id", "user_id", ["a", "b"])
    expected = {u: (1 + u % 7) / 2 if u % 3 == 0 else 0.0 for u in range(1000)}
    assert {r.user_id: (r.a, r.b) for r in means.collect()} == {u: (a, 1 - a) for u, a in expected.items()}
    parts = R.likes_in_parts(frame, "post_id", "user_id").groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 8 and max(r["count"] for r in parts) < 300


def test_recommendations_follow_the_own_likes(spark):
    """Two camps like posts of their own; later each goes on with posts of its camp."""
    rng = random.Random(82)
    day = dt.datetime(2026, 4, 1)
    rows = [(u, rng.randrange(50) * 2 + u % 2, "like", day) for u in range(300) for _ in range(8)]
    rows += [(u, rng.randrange(50) * 2 + u % 2, "like", day + dt.timedelta(days=20)) for u in range(300) for _ in range(4)]
    feed = spark.createDataFrame(rows, "user_id long, post_id long, action string, time timestamp_ntz")
    found, quality = R.post_recommendations(feed, dt.datetime(2026, 4, 20))
    found = found.collect()
    assert sum(r.post_id % 2 == r.user_id % 2 for r in found) > 0.9 * len(found)
    past = {r[:2] for r in rows if r[3] == day}
    assert not past & {(r.user_id, r.post_id) for r in found}
    rate = {r.method: r.rate for r in quality.collect()}
    assert rate["taste"] > rate["most_liked"]


def test_without_likes_nothing_is_recommended(spark):
    feed = spark.createDataFrame([(1, 1, "view", dt.datetime(2026, 4, 1))], "user_id long, post_id long, action string, time timestamp_ntz")
    found, quality = R.post_recommendations(feed, dt.datetime(2026, 4, 20))
    assert found.collect() == []
    assert [r.users for r in quality.collect()] == [0, 0]


def test_job_reports_its_hit_rate(spark, sf001, tmp_path):
    found = audience.post_recommendations(spark, sf001, outbox_location=str(tmp_path / "outbox"))
    assert found.dtypes == [("user_id", "bigint"), ("rank", "int"), ("post_id", "bigint")]
    assert found.count() == found.select("user_id", "rank").distinct().count() == found.select("user_id", "post_id").distinct().count() > 0
    report = {r.metric: r.value for r in read_outbox(spark, str(tmp_path / "outbox")).collect()}
    assert report["taste"] >= report["most_liked"] / 2
