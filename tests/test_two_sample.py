from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators.two_sample import auc_from_ranks, mann_whitney, student_ttest, welch_ttest

A = [1, 2, 2, 3, 4, 5]
B = [2, 4, 5, 6, 8, 9, 9]


def _frame(spark, a, b, by=None):
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b]
    return spark.createDataFrame(rows, "g string, v double")


def close(x, y, rel=1e-9):
    return abs(x - y) <= rel * max(abs(x), abs(y))


def test_welch_worked_example(spark):
    r = welch_ttest(_frame(spark, A, B), "v", "g", "a", "b").first()
    assert (r.n_a, r.n_b) == (6, 7)
    assert close(r.t_stat, -2.8157042455, 1e-9) and close(r.df, 9.5611891934, 1e-9)
    assert close(r.p_value, 0.0190690087, 1e-8)


def test_student_worked_example(spark):
    r = student_ttest(_frame(spark, A, B), "v", "g", "a", "b").first()
    assert close(r.t_stat, -2.6925649837, 1e-9) and r.df == 11
    assert close(r.p_value, 0.0209329947, 1e-8)


def test_mann_whitney_worked_example(spark):
    r = mann_whitney(_frame(spark, A, B), "v", "g", "a", "b").first()
    assert r.u_stat == 6.0
    assert close(r.p_value, 0.0364709008, 1e-8)


def test_empty_and_degenerate_samples(spark):
    empty = spark.createDataFrame([], "g string, v double")
    for test in (welch_ttest, student_ttest):
        r = test(empty, "v", "g", "a", "b").first()
        assert (r.n_a, r.n_b, r.t_stat, r.p_value) == (0, 0, None, None)
    r = mann_whitney(empty, "v", "g", "a", "b").first()
    assert (r.n_a, r.u_stat, r.p_value) == (0, None, None)
    flat = _frame(spark, [1, 1, 1], [1, 1])
    assert welch_ttest(flat, "v", "g", "a", "b").first().t_stat is None
    r = mann_whitney(flat, "v", "g", "a", "b").first()
    assert r.u_stat == 3.0 and r.p_value is None


def test_tests_by_key_match_single_tests(spark):
    rows = ([("k1", "a", float(v)) for v in A] + [("k1", "b", float(v)) for v in B]
            + [("k2", "a", float(v)) for v in B] + [("k2", "b", float(v)) for v in A])
    df = spark.createDataFrame(rows, "k string, g string, v double").repartition(5)
    got = {r.k: r for r in mann_whitney(df, "v", "g", "a", "b", by=["k"]).collect()}
    assert got["k1"].u_stat == 6.0 and got["k2"].u_stat == 36.0
    assert close(got["k1"].p_value, got["k2"].p_value, 1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=25), st.lists(st.integers(0, 6), min_size=1, max_size=25))
def test_u_statistics_are_complementary(spark, a, b):
    df = _frame(spark, a, b)
    u_ab = mann_whitney(df, "v", "g", "a", "b").first().u_stat
    u_ba = mann_whitney(df, "v", "g", "b", "a").first().u_stat
    brute = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert u_ab == brute
    assert u_ab + u_ba == len(a) * len(b)


def test_ranks_spanning_many_ranges(spark):
    # More distinct values than rank ranges, many ties, spread over partitions.
    rows = [("a" if i % 3 else "b", float(i % 257)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    a = [v for g, v in rows if g == "a"]
    b = [v for g, v in rows if g == "b"]
    from collections import Counter
    cb = Counter(b)
    below = {}
    run = 0
    for v in sorted(set(a) | set(b)):
        below[v] = run
        run += cb[v]
    brute = sum(below[x] + 0.5 * cb[x] for x in a)
    assert mann_whitney(df, "v", "g", "a", "b").first().u_stat == brute


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "y int, s double")
    assert auc_from_ranks(df, "s", "y").first().auc == 0.875
    assert F is not None
