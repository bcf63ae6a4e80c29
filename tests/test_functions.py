import datetime as dt
import math

from pyspark.sql import functions as F

from feedlens.functions.columns import (POISSON1_CDF, hash_mod, poisson1_draw, round_even,
                                        text_hash_u32, time_bucket, week_start)
from feedlens.functions.stats import normal_two_sided_p, student_t_two_sided_p
from feedlens.operators.aggregates import exact_quantile


def test_round_half_even(spark):
    row = spark.range(1).select(round_even(F.lit(0.125), 2).alias("a"),
                                round_even(F.lit(23.0) / 40, 2).alias("b"),
                                round_even(F.lit(2.5), 0).alias("c")).first()
    assert (row.a, row.b, row.c) == (0.12, 0.57, 2.0)


def test_portable_hash_and_buckets(spark):
    row = spark.range(1).select(text_hash_u32(F.lit("7:42")).alias("h"),
                                hash_mod(F.lit(7), 50).alias("b")).first()
    assert row.h == 2903997543
    assert 0 <= row.b < 50


def test_week_start_is_monday(spark):
    d = spark.range(1).select(week_start(F.lit("2024-01-07").cast("date")).alias("w")).first().w
    assert d == dt.date(2024, 1, 1)


def test_quarter_hour_bucket(spark):
    ts = spark.range(1).select(time_bucket(F.lit("2026-04-26 12:07:59").cast("timestamp_ntz")).alias("t")).first().t
    assert ts == dt.datetime(2026, 4, 26, 12, 0)


def test_poisson_draw_inverse_cdf(spark):
    assert abs(POISSON1_CDF[0] - math.exp(-1)) < 1e-15
    rows = (spark.range(200_000)
            .select(poisson1_draw(text_hash_u32(F.col("id").cast("string"))).alias("w"))
            .agg(F.avg("w").alias("m"), F.var_samp("w").alias("v"), F.min("w").alias("lo")).first())
    assert abs(rows.m - 1) < 0.01 and abs(rows.v - 1) < 0.02 and rows.lo == 0
    edge = spark.createDataFrame([(0,), (2 ** 32 - 1,)], "u long").select(poisson1_draw("u").alias("w")).collect()
    assert [r.w for r in edge][0] == 0 and [r.w for r in edge][1] >= 10


def test_exact_quantile_without_interpolation(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1, 11)] + [(2, None), (3, 5.0)], "g int, v double")
    got = {r.g: r.q for r in exact_quantile(df, "v", 0.9, ["g"], "q").collect()}
    assert got == {1: 10.0, 3: 5.0}


def test_tail_probabilities_keep_relative_accuracy(spark):
    row = spark.range(1).select(normal_two_sided_p(F.lit(15.0)).alias("z"),
                                student_t_two_sided_p(F.lit(0.0), F.lit(10.0)).alias("t0"),
                                normal_two_sided_p(F.lit(-0.2)).alias("neg")).first()
    assert abs(row.z - 7.3419323986e-51) / 7.3419323986e-51 < 1e-8
    assert abs(row.t0 - 1.0) < 1e-12
    assert row.neg == 1.0


def test_exact_quantile_with_ties_and_null_keys(spark):
    groups = {"a": [5] * 70 + [9] * 30, "b": list(range(2500)), None: [3, 1, 2]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("a", None)], "g string, v int")
    for q in (0.0, 0.7, 0.999, 1.0):
        expected = {g: sorted(values)[min(int(len(values) * q + 1e-9), len(values) - 1)] for g, values in groups.items()}
        assert {r.g: r.q for r in exact_quantile(df, "v", q, ["g"], "q").collect()} == expected
