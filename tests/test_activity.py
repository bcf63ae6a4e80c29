"""Sessions and replies against going through the rows one by one, on rows made up for the test."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

from feedlens.plans import activity

START = dt.datetime(2026, 4, 20, 23, 50)


def test_sessions_equal_going_through_the_rows(spark):
    rng = random.Random(71)
    gaps = [0, 1, 600, 1799.5, 1800, 1800.000001, 1801, 7200]
    feed, messages = [], []
    for user in range(30):
        time = START
        for _ in range(rng.randint(1, 60)):
            time += dt.timedelta(seconds=rng.choice(gaps))
            rng.choice([feed, messages]).append((user, time))
    # one user without a pause for days: a single session over very many slots
    feed += [(99, START + dt.timedelta(minutes=29 * k)) for k in range(400)]
    log = lambda rows: spark.createDataFrame(rng.sample(rows, len(rows)), "user_id long, time timestamp_ntz")
    expected = []
    by_user = defaultdict(list)
    for kind, rows in enumerate((feed, messages)):
        for user, time in rows:
            by_user[user].append((time, kind))
    for user, rows in by_user.items():
        last = None
        for time, kind in sorted(rows):
            if last is None or time - last > dt.timedelta(minutes=30):
                expected.append([user, time, time, 0, 0])
            expected[-1][2] = last = time
            expected[-1][3 + kind] += 1
    found = activity.user_sessions(log(feed), log(messages)).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(map(tuple, expected))
    assert all(abs(r.duration_s - (r.session_end - r.session_start).total_seconds()) < 1e-6 for r in found)
    assert [r.feed_rows for r in found if r.user_id == 99] == [400]


def test_replies_equal_going_through_the_messages(spark):
    rng = random.Random(72)
    rows = [(rng.randint(1, 5), rng.randint(-1, 5), START + dt.timedelta(minutes=rng.randrange(0, 6000, 7))) for _ in range(500)]
    rows += rng.sample(rows, 60)
    days = defaultdict(list)
    for a, b, time in rows:
        if b > 0 and a != b:
            replies = [t for x, y, t in rows if (x, y) == (b, a) and t > time]
            days[time.date()].append((min(replies) - time).total_seconds() if replies else None)
    expected = {}
    for day, waits in days.items():
        known = [w for w in waits if w is not None]
        expected[day] = (len(waits), len(known), sum(w <= 86400 for w in known), median(known) if known else None)
    found = activity.messenger_replies(spark.createDataFrame(rows, "user_id long, receiver_id long, time timestamp_ntz")).collect()
    assert {r.event_date: tuple(r)[1:] for r in found} == expected
