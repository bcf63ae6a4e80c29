"""Experiment analysis on the per-user unit table: CTR units, group summaries, smoothed and
linearized CTR, Poisson bootstrap, hash buckets and A/A resampling.

Units are one row per (exp_group, user_id) and stay distributed; tests run through
``feedlens.operators.two_sample`` with one result row per key.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import action_is, event_date, hash_mod, poisson1_draw, ratio, round_even
from feedlens.operators.aggregates import date_window, exact_quantile
from feedlens.operators.sampling import replicate_hash, smallest_hash_sample
from feedlens.operators.two_sample import mann_whitney, student_ttest, welch_ttest
from feedlens.plans.product import as_date
from feedlens.session import materialize

UNIT_KEY = ["exp_group", "user_id"]


def user_ctr(feed: DataFrame, start, end, groups: list[int] | None = None) -> DataFrame:
    """Likes, views and CTR per (exp_group, user) over the dates ``start..end``; CTR is null when
    a user has no views."""
    rows = feed.where(date_window("time", start, end))
    if groups is not None:
        rows = rows.where(F.col("exp_group").isin(*groups))
    return (rows.groupBy(*UNIT_KEY)
            .agg(F.count_if(action_is("like")).alias("likes"), F.count_if(action_is("view")).alias("views"))
            .select(*UNIT_KEY, "likes", "views", ratio("likes", "views").alias("ctr")))


def group_pooled_ctr(units: DataFrame) -> DataFrame:
    """Pooled CTR per group: sum of likes over sum of views (a ratio of sums)."""
    return units.groupBy("exp_group").agg(ratio(F.sum("likes"), F.sum("views")).alias("pooled_ctr"))


def group_summary(units: DataFrame) -> DataFrame:
    """Per group: users, users with views, mean user CTR and pooled CTR."""
    return units.groupBy("exp_group").agg(
        F.count(F.lit(1)).alias("users"), F.count("ctr").alias("users_with_views"),
        F.avg("ctr").alias("mean_ctr"), ratio(F.sum("likes"), F.sum("views")).alias("pooled_ctr"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """``(likes + alpha g) / (views + alpha)`` with ``g`` the pooled CTR of the user's own group.
    The per-group table has one row per experiment group and is broadcast."""
    g = group_pooled_ctr(units)
    return (units.join(F.broadcast(g), "exp_group")
            .select(*UNIT_KEY, "likes", "views",
                    ((F.col("likes") + F.lit(alpha) * F.col("pooled_ctr")) /
                     (F.col("views") + F.lit(alpha))).alias("smoothed_ctr")))


def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 42) -> DataFrame:
    """Poisson bootstrap of each group's pooled CTR.

    Each user gets an independent Poisson(1) weight per replicate, drawn from the portable hash of
    ``'seed:replicate:user_id'``. Users are spread over the cluster, expanded to replicates inside
    their task and summed per (group, replicate) with map-side partial aggregation, so the only
    shuffle carries one partial row per (group, replicate) per task.
    Output: ``exp_group, replicate, weight_sum, ctr``."""
    parallelism = units.sparkSession.sparkContext.defaultParallelism
    spread = units.select(*UNIT_KEY, "likes", "views").repartition(parallelism, "user_id")
    weighted = (spread.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
                .withColumn("w", poisson1_draw(replicate_hash(seed, "replicate", "user_id")).cast("long")))
    return (weighted.groupBy("exp_group", "replicate")
            .agg(F.sum("w").alias("weight_sum"),
                 F.sum(F.col("w") * F.col("likes")).alias("_l"),
                 F.sum(F.col("w") * F.col("views")).alias("_v"))
            .select("exp_group", F.col("replicate").cast("int").alias("replicate"),
                    "weight_sum", ratio("_l", "_v").alias("ctr")))


def bootstrap_difference(reps: DataFrame, a: int, b: int, level: float = 0.95) -> DataFrame:
    """Difference ``a - b`` of the two groups per replicate, its mean and percentile interval
    (linear interpolation), and the rank-sum p-value of the two groups' replicate values."""
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    per_rep = reps.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == a, F.col("ctr"))).alias("_a"),
        F.max(F.when(F.col("exp_group") == b, F.col("ctr"))).alias("_b"))
    diffs = per_rep.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        (F.col("_a") - F.col("_b")).alias("diff"))
    summary = diffs.agg(F.count(F.lit(1)).alias("replicates"), F.avg("diff").alias("mean_diff"),
                        F.percentile("diff", lo).alias("ci_low"), F.percentile("diff", hi).alias("ci_high"))
    mw = mann_whitney(reps, "ctr", "exp_group", a, b).select(F.col("p_value").alias("mw_p_value"))
    return summary.withColumn("mw_p_value", mw.scalar())


def bucket_ctr(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Users hashed into ``buckets`` by the portable hash of the user id: per (group, bucket) the users and their pooled
    ``bucket_ctr``."""
    return units.groupBy("exp_group", hash_mod("user_id", buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"), ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr"))


def bucket_metrics(units: DataFrame, buckets: int = 50, q: float = 0.9) -> DataFrame:
    """``bucket_ctr`` with ``ctr9``, the exact ``q`` quantile of the bucket's user CTR."""
    units = materialize(units)
    q9 = exact_quantile(units.withColumn("bucket", hash_mod("user_id", buckets)), "ctr", q, ["exp_group", "bucket"], name="ctr9")
    return (bucket_ctr(units, buckets).join(q9, ["exp_group", "bucket"], "left")
            .select("exp_group", "bucket", "users", "bucket_ctr", "ctr9"))


def pair_roles(units: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Each unit once per pair it belongs to, with ``pair`` ('c-t') and ``role`` ('a' for the
    control, 'b' for the treatment)."""
    entries = []
    for c, t in pairs:
        name = f"{c}-{t}"
        entries.append(F.when(F.col("exp_group") == c, F.struct(F.lit(name).alias("pair"), F.lit("a").alias("role"))))
        entries.append(F.when(F.col("exp_group") == t, F.struct(F.lit(name).alias("pair"), F.lit("b").alias("role"))))
    return (units.withColumn("_p", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())))
            .select("*", "_p.pair", "_p.role").drop("_p"))


def linearized_likes(units: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """``likes - c views`` per (pair, group, user) with ``c`` the pooled CTR of the pair's
    control group, the same ``c`` for both groups of the pair."""
    roles = pair_roles(units, pairs)
    control = (roles.where(F.col("role") == "a").groupBy("pair")
               .agg(ratio(F.sum("likes"), F.sum("views")).alias("_c")))
    return (roles.join(F.broadcast(control), "pair")
            .select("pair", "exp_group", "user_id", "role",
                    (F.col("likes") - F.col("_c") * F.col("views")).alias("linearized_likes"), "ctr"))


def linearization_comparison(units: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Per pair: Student t-test on raw user CTR beside Welch t-test on linearized likes."""
    lin = linearized_likes(units, pairs)
    student = student_ttest(lin, "ctr", "role", "a", "b", by=["pair"]).select(
        "pair", F.lit("student_ctr").alias("method"), "n_a", "n_b",
        F.col("t_stat").alias("statistic"), "p_value")
    welch = welch_ttest(lin, "linearized_likes", "role", "a", "b", by=["pair"]).select(
        "pair", F.lit("welch_linearized").alias("method"), "n_a", "n_b",
        F.col("t_stat").alias("statistic"), "p_value")
    wanted = [(f"{c}-{t}", method) for c, t in pairs for method in ("student_ctr", "welch_linearized")]
    return every_test(student.unionByName(welch), wanted, "pair string, method string")


def every_test(tests: DataFrame, wanted: list[tuple], keys: str) -> DataFrame:
    """The rows of ``tests`` for each of the ``wanted`` keys; a test without any sample has sizes 0 and nulls."""
    grid = tests.sparkSession.createDataFrame(wanted, keys)
    found = F.broadcast(grid).join(tests, grid.columns, "left")
    return found.select([F.coalesce(c, F.lit(0).cast("long")).alias(c) if c in ("n_a", "n_b") else c for c in tests.columns])


def test_rows(df: DataFrame, value: str, group: str, a, b, by: list[str] = ()) -> DataFrame:
    """Welch and Mann–Whitney of one sample pair as rows ``*by, method, n_a, n_b, statistic,
    p_value``."""
    by = list(by)
    w = welch_ttest(df, value, group, a, b, by).select(
        *by, F.lit("welch").alias("method"), "n_a", "n_b", F.col("t_stat").alias("statistic"), "p_value")
    m = mann_whitney(df, value, group, a, b, by).select(
        *by, F.lit("mannwhitney").alias("method"), "n_a", "n_b", F.col("u_stat").alias("statistic"), "p_value")
    return w.unionByName(m)


def experiment_metric_tests(units: DataFrame, groups: list[int],
                            metrics: tuple[str, ...] = ("views", "likes", "ctr")) -> DataFrame:
    """Welch and Mann–Whitney tests of every metric for every pair of groups in one job.

    Each unit is expanded to its (pair, role, metric) rows, so all pairs and metrics are keys of
    the same distributed tests."""
    pairs = list(combinations(sorted(groups), 2))
    roles = pair_roles(units, pairs)
    long = (roles.select(F.split("pair", "-").getItem(0).cast("int").alias("group_a"),
                         F.split("pair", "-").getItem(1).cast("int").alias("group_b"), "role",
                         F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                       F.col(m).cast("double").alias("value"))
                                              for m in metrics])).alias("_m"))
            .select("group_a", "group_b", "role", "_m.metric", "_m.value"))
    tests = test_rows(long, "value", "role", "a", "b", ["group_a", "group_b", "metric"]).select(
        "group_a", "group_b", "metric", "method", "n_a", "n_b", "statistic", "p_value")
    wanted = [(a, b, metric, method) for a, b in pairs for metric in metrics for method in ("welch", "mannwhitney")]
    return every_test(tests, wanted, "group_a int, group_b int, metric string, method string")


def segment_effects(feed: DataFrame, start, end, control: int, treatment: int) -> DataFrame:
    """The effect on likes within each gender, age band, OS, source and country, for the dates ``start..end``.

    A level's units are the users with rows in it, counted over those rows. Their linearized likes (likes minus the level's control CTR
    times views) are compared by Welch's t-test, control minus treatment. With so many levels some differ by chance, so ``p_adjusted`` multiplies each p-value
    by their number (Bonferroni). Output: ``dimension, level, users_control, users_treatment, ctr_control, ctr_treatment, t_stat,
    p_value, p_adjusted``; a null attribute is a level of its own."""
    dimensions = {"gender": F.col("gender"), "age_band": (F.floor(F.col("age") / 10) * 10).cast("long"),
                  "os": F.col("os"), "source": F.col("source"), "country": F.col("country")}
    counts = [F.count_if(action_is("like")).alias("likes"), F.count_if(action_is("view")).alias("views")]
    rows = (feed.where(date_window("time", start, end) & F.col("exp_group").isin(control, treatment))
            .select(*UNIT_KEY, "action", *[value.cast("string").alias(name) for name, value in dimensions.items()])
            .groupBy(*UNIT_KEY, *dimensions).agg(*counts))
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("level")) for name in dimensions]))
    units = materialize(rows.select(*UNIT_KEY, "likes", "views", levels.alias("of")).groupBy(*UNIT_KEY, "of")
                        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")))
    of = lambda group, column: F.sum(F.when(F.col("exp_group") == group, F.col(column)))
    users = lambda group: F.count_if(F.col("exp_group") == group)
    levels = units.groupBy("of").agg(
        users(control).alias("users_control"), users(treatment).alias("users_treatment"),
        ratio(of(control, "likes"), of(control, "views")).alias("ctr_control"), ratio(of(treatment, "likes"), of(treatment, "views")).alias("ctr_treatment"))
    linearized = units.join(levels, "of").select("of", "exp_group", (F.col("likes") - F.col("ctr_control") * F.col("views")).alias("value"))
    tests = welch_ttest(linearized, "value", "exp_group", control, treatment, by=["of"]).select("of", "t_stat", "p_value")
    result = materialize(levels.join(tests, "of"))
    adjusted = F.least(F.lit(1.0), F.col("p_value") * result.agg(F.count("p_value")).scalar())
    return result.select("of.dimension", "of.level", "users_control", "users_treatment", "ctr_control", "ctr_treatment", "t_stat", "p_value",
                         F.when(F.col("p_value").isNotNull(), adjusted).alias("p_adjusted"))


# Normal quantiles for a two-sided level of 5% and a power of 80%: 1.959964 + 0.841621.
DETECTABLE = 2.801585


def duration_plan(feed: DataFrame, last_day, most_days: int = 28, groups: int = 5) -> DataFrame:
    """The smallest relative effect that two of ``groups`` equal groups would reveal after 1 to ``most_days`` days, judged by the users of
    the last that many dates: ``days, metric, users, mean, sd, min_effect_pct`` for likes, views and ctr per user.

    The log is read once and summed per user and date. A user's running totals change only on dates with rows, so each of them stands for all lengths
    up to the next earlier date; no length is summed from the log again."""
    back = F.datediff(F.lit(str(last_day)).cast("date"), event_date("time")) + 1
    daily = feed.where(date_window("time", as_date(last_day) - dt.timedelta(days=most_days - 1), last_day)).groupBy("user_id", back.alias("from")).agg(
        F.count_if(action_is("like")).alias("likes"), F.count_if(action_is("view")).alias("views"))
    newest_first = Window.partitionBy("user_id").orderBy("from")
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("from").over(newest_first) - 1, F.lit(most_days))
    totals = daily.select(F.col("from"), until.alias("until"), F.sum("likes").over(so_far).alias("likes"), F.sum("views").over(so_far).alias("views"))
    metrics = {"likes": F.col("likes").cast("double"), "views": F.col("views").cast("double"), "ctr": ratio("likes", "views")}
    stats = totals.withColumn("days", F.explode(F.sequence("from", "until"))).groupBy("days").agg(*[
        F.struct(F.count(v).alias("users"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")).alias(m) for m, v in metrics.items()])
    lengths = feed.sparkSession.range(1, most_days + 1).select(F.col("id").cast("int").alias("days"))
    rows = lengths.join(stats, "days", "left").select("days", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("of")) for m in metrics])))
    effect = ratio(100 * DETECTABLE * F.col("of.sd") * F.sqrt(ratio(F.lit(2 * groups), "of.users")), "of.mean")
    return rows.select("days", "metric", F.coalesce("of.users", F.lit(0)).cast("long").alias("users"), "of.mean", "of.sd", effect.alias("min_effect_pct"))


def aa_resample(units: DataFrame, a: int, b: int, n: int = 500, replicates: int = 10000,
                seed: int = 42) -> DataFrame:
    """A/A resampling: in each replicate, each group's ``n`` units with the smallest hash of
    ``'seed:replicate:user_id'`` (ties by user id), compared by Welch's t-test on CTR. No rows
    when a group has fewer than ``n`` units. Output: ``replicate, t_stat, p_value``."""
    pool = units.where(F.col("exp_group").isin(a, b) & F.col("ctr").isNotNull()).select(
        "exp_group", "user_id", "ctr")
    sample = smallest_hash_sample(pool, "user_id", ["exp_group"], n, seed, replicates)
    tests = welch_ttest(sample, "ctr", "exp_group", a, b, by=["replicate"])
    return (tests.where((F.col("n_a") == n) & (F.col("n_b") == n))
            .select(F.col("replicate").cast("int").alias("replicate"), "t_stat", "p_value"))


def false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share of p-values at or below ``alpha`` in percent (2 places); about ``100 alpha`` for a
    sound split."""
    return pvalues.agg(F.count("p_value").alias("replicates"),
                       F.count_if(F.col("p_value") <= alpha).alias("false_positives")).select(
        "replicates", "false_positives",
        round_even(ratio(F.col("false_positives") * 100, "replicates"), 2).alias("fpr_pct"))
