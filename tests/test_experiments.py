"""Resampling on groups the test builds: exact sample sizes, the false-positive rate under a
true null, bootstrap weights and the bootstrap interval."""

import random

from pyspark.sql import functions as F

from feedlens.operators.aggregates import density_curve, histogram
from feedlens.operators.sampling import smallest_hash_sample
from feedlens.plans import experiments as X
from feedlens.session import materialize


def _null_units(spark, users=600, seed=3):
    # Two groups drawn from the same distribution: an A/A split with no effect.
    rnd = random.Random(seed)
    rows = []
    for g in (2, 3):
        for i in range(users):
            views = rnd.randint(1, 30)
            likes = sum(rnd.random() < 0.2 for _ in range(views))
            rows.append((g, g * 100000 + i, likes, views, likes / views))
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long, ctr double")


def test_smallest_hash_sample_is_exact_and_brute_force_equal(spark):
    units = _null_units(spark, users=40).where("exp_group = 2")
    got = smallest_hash_sample(units, "user_id", ["exp_group"], 7, 42, 3)
    assert got.groupBy("replicate").count().where("count != 7").count() == 0
    import hashlib
    ids = [r.user_id for r in units.collect()]
    for rep in (1, 2, 3):
        h = sorted((int(hashlib.md5(f"42:{rep}:{u}".encode()).hexdigest()[:8], 16), u) for u in ids)[:7]
        want = sorted(u for _, u in h)
        assert sorted(r.user_id for r in got.where(F.col("replicate") == rep).collect()) == want


def test_aa_false_positive_rate_near_five_percent(spark):
    units = _null_units(spark)
    pvals = X.aa_resample(units, 2, 3, n=100, replicates=400, seed=42)
    fpr = X.false_positive_rate(pvals).first()
    assert fpr.replicates == 400
    assert 1.5 <= fpr.fpr_pct <= 9.0
    assert X.aa_resample(units, 2, 3, n=601, replicates=5).count() == 0


def test_bootstrap_weights_and_interval(spark):
    units = _null_units(spark, users=200).withColumn("exp_group", F.when(F.col("exp_group") == 2, 1).otherwise(2))
    reps = X.poisson_bootstrap(units, replicates=300, seed=42).cache()
    stats = reps.groupBy("exp_group").agg(F.avg("weight_sum").alias("w")).collect()
    assert all(abs(r.w - 200) < 5 for r in stats)
    diff = X.bootstrap_difference(reps, 1, 2).first()
    assert diff.replicates == 300 and diff.ci_low < diff.mean_diff < diff.ci_high


def test_linearized_control_sums_to_zero(spark):
    units = _null_units(spark, users=100)
    lin = X.linearized_likes(units, [(2, 3)])
    total = lin.where("role = 'a'").agg(F.sum("linearized_likes")).first()[0]
    assert abs(total) < 1e-6


def test_histogram_counts_every_unit(spark):
    units = _null_units(spark, users=150)
    h = histogram(units, "ctr", ["exp_group"], 20)
    per = {r.exp_group: r.n for r in h.groupBy("exp_group").agg(F.sum("users").alias("n")).collect()}
    assert per == {2: 150, 3: 150}
    assert h.agg(F.max("bin")).first()[0] <= 20


def test_density_integrates_to_about_one(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(rnd.random(),) for _ in range(2000)], "p_value double")
    d = density_curve(df, "p_value", 101).orderBy("x").collect()
    assert len(d) == 101
    area = sum(r.density for r in d) * 0.01
    assert 0.85 < area < 1.05


def _brute_sample(ids, n, reps, seed=42):
    import hashlib
    out = {}
    for rep in reps:
        h = sorted((int(hashlib.md5(f"{seed}:{rep}:{u}".encode()).hexdigest()[:8], 16), u) for u in ids)[:n]
        out[rep] = sorted(u for _, u in h)
    return out


def test_prefiltered_sample_is_exact(spark, monkeypatch):
    from feedlens.operators import sampling
    units = spark.range(3000).select(F.lit(1).alias("g"), F.col("id").alias("user_id"))
    want = _brute_sample(range(3000), 5, range(1, 21))
    for sigmas in (8.0, -2.0):
        # -2 puts the threshold below the expected 5th smallest hash, so most keys take the
        # exact fallback path.
        monkeypatch.setattr(sampling, "PREFILTER_SIGMAS", sigmas)
        got = smallest_hash_sample(units, "user_id", ["g"], 5, 42, 20).collect()
        per = {}
        for r in got:
            per.setdefault(r.replicate, []).append(r.user_id)
        assert {k: sorted(v) for k, v in per.items()} == want


def test_more_hashes_make_more_tasks(spark, monkeypatch):
    from feedlens.operators import sampling
    tasks = []
    monkeypatch.setattr(sampling, "HASHES_AT_ONCE", 1000, raising=False)
    monkeypatch.setattr(sampling, "materialize", lambda df: tasks.append(df.rdd.getNumPartitions()) or materialize(df))
    units = spark.range(3000).select(F.lit(1).alias("g"), F.col("id").alias("user_id"))
    assert smallest_hash_sample(units, "user_id", ["g"], 5, 42, 20).count() == 100
    assert tasks == [60]
