"""Two-sample tests on a long table ``(*by, group, value)``, one result row per ``by`` key.

All statistics are oriented as sample ``a`` minus sample ``b``. Moments are gathered in one
aggregation pass with map-side partial aggregation, so one job can test many metrics, pairs or
resampling replicates at once; only the per-key results reach the p-value expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_two_sided_p, student_t_two_sided_p
from feedlens.session import materialize

# Number of value ranges per key for the distributed rank computation.
RANK_RANGES = 64


def _keyed(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """Tests without ``by`` get a constant key for their intermediate keyed steps."""
    if by:
        return df, list(by)
    return df.withColumn("_key", F.lit(0)), ["_key"]


def _aggregate(df: DataFrame, by: list[str], *exprs) -> DataFrame:
    """Keyed aggregate, or a global one without ``by``: it returns one row even for no input."""
    return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)


def sample_moments(df: DataFrame, value: str, group: str, a, b, by: list[str]) -> DataFrame:
    """Per key: count, mean and sample variance of the non-null values of each sample."""
    v = F.col(value).cast("double")
    in_a = (F.col(group) == F.lit(a)) & v.isNotNull()
    in_b = (F.col(group) == F.lit(b)) & v.isNotNull()
    out = _aggregate(
        df.where(F.col(group).isin(a, b)), list(by),
        F.count_if(in_a).alias("n_a"), F.count_if(in_b).alias("n_b"),
        F.avg(F.when(in_a, v)).alias("m_a"), F.avg(F.when(in_b, v)).alias("m_b"),
        F.var_samp(F.when(in_a, v)).alias("v_a"), F.var_samp(F.when(in_b, v)).alias("v_b"))
    return out.fillna(0, subset=["n_a", "n_b"])


def _finish(moments: DataFrame, by: list[str], t: Column, dof: Column, ok: Column) -> DataFrame:
    staged = moments.select(*by, F.col("n_a").cast("long").alias("n_a"),
                            F.col("n_b").cast("long").alias("n_b"),
                            F.when(ok, t).alias("t_stat"), F.when(ok, dof).alias("df"))
    p = F.when(F.col("t_stat").isNotNull(), student_t_two_sided_p("t_stat", "df"))
    return staged.select(*by, "n_a", "n_b", "t_stat", "df", p.alias("p_value"))


def welch_ttest(df: DataFrame, value: str, group: str, a, b, by: list[str] = ()) -> DataFrame:
    """Two-sided Welch t-test (unequal variances).

    Output: ``*by, n_a, n_b, t_stat, df, p_value``; the statistic is null when a sample has fewer
    than two values or the pooled standard error is 0."""
    by = list(by)
    m = sample_moments(df, value, group, a, b, by)
    se_a = F.col("v_a") / F.col("n_a")
    se_b = F.col("v_b") / F.col("n_b")
    s = se_a + se_b
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (s > 0)
    t = (F.col("m_a") - F.col("m_b")) / F.sqrt(s)
    dof = s * s / (se_a * se_a / (F.col("n_a") - 1) + se_b * se_b / (F.col("n_b") - 1))
    return _finish(m, by, t, dof, ok)


def student_ttest(df: DataFrame, value: str, group: str, a, b, by: list[str] = ()) -> DataFrame:
    """Two-sided Student t-test with pooled variance, ``df = n_a + n_b - 2``.

    Output: ``*by, n_a, n_b, t_stat, df, p_value``."""
    by = list(by)
    m = sample_moments(df, value, group, a, b, by)
    dof = (F.col("n_a") + F.col("n_b") - 2).cast("double")
    vp = ((F.col("n_a") - 1) * F.col("v_a") + (F.col("n_b") - 1) * F.col("v_b")) / dof
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (vp > 0)
    t = (F.col("m_a") - F.col("m_b")) / F.sqrt(vp * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    return _finish(m, by, t, dof, ok)


def mid_ranks(values: DataFrame, keys: list[str], ranges: int = RANK_RANGES,
              single_key: bool = False) -> DataFrame:
    """Mid-ranks of distinct values counted with multiplicity, within each key.

    ``values`` holds one row per ``(*keys, v)`` with a count ``c``. A window over a whole key would
    put every distinct value of that key in one task, so ranks are built in three parallel steps:
    values are cut into ``ranges`` ranges at approximate quantiles of the distinct values, the
    ranges' totals give each range's offset (a tiny table), and running sums run within a range.
    Hot values cost nothing extra: they are single rows here. Output adds ``rank`` (mean rank of
    the ``c`` tied positions). With ``single_key`` (one constant key) the bounds and offsets are
    a row and ``ranges`` rows, and are broadcast rather than joined on the constant key.
    """
    probs = [i / ranges for i in range(1, ranges)]
    cuts = F.percentile_approx("v", probs, 10_000).alias("_bounds")
    if single_key:
        with_bounds = values.withColumn("_bounds", values.agg(cuts).scalar())
    else:
        with_bounds = values.join(values.groupBy(*keys).agg(cuts), keys)
    small = F.broadcast if single_key else (lambda df: df)
    ranged = (with_bounds
              .withColumn("_rid", F.size(F.filter("_bounds", lambda x: x < F.col("v"))))
              .drop("_bounds"))
    totals = ranged.groupBy(*keys, "_rid").agg(F.sum("c").alias("_rc"))
    before = Window.partitionBy(*keys).orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_rid", F.coalesce(F.sum("_rc").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, "_rid").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(small(offsets), [*keys, "_rid"])
            .withColumn("_below", F.coalesce(F.sum("c").over(within), F.lit(0)))
            .withColumn("rank", F.col("_off") + F.col("_below") + (F.col("c") + 1) / F.lit(2.0))
            .drop("_rid", "_off", "_below"))


def mann_whitney(df: DataFrame, value: str, group: str, a, b, by: list[str] = ()) -> DataFrame:
    """Two-sided Mann–Whitney rank-sum test, normal approximation with tie and continuity
    corrections.

    ``U = R_a - n_a (n_a + 1) / 2`` with ``R_a`` the sum of sample a's mid-ranks;
    ``sigma^2 = n_a n_b / 12 * (N + 1 - sum(k^3 - k) / (N (N - 1)))`` over tie groups of size k;
    ``z = (|U - n_a n_b / 2| - 0.5) / sigma``; ``p = min(1, erfc(z / sqrt 2))``.
    Output: ``*by, n_a, n_b, u_stat, p_value``; U is null when a sample is empty, p also when
    sigma is 0. The call runs one job that checkpoints the distinct-value counts.
    """
    by = list(by)
    kd, keys = _keyed(df, by)
    v = F.col(value).cast("double")
    counts = (kd.where(F.col(group).isin(a, b) & v.isNotNull())
              .groupBy(*keys, v.alias("v"))
              .agg(F.count_if(F.col(group) == F.lit(a)).alias("c_a"),
                   F.count_if(F.col(group) == F.lit(b)).alias("c_b"))
              .withColumn("c", F.col("c_a") + F.col("c_b")))
    # The distinct-value table feeds the range bounds, the range totals and the ranks; it is
    # computed once (one row per distinct value and key) instead of once per branch.
    ranked = mid_ranks(materialize(counts), keys, single_key=not by)
    c = F.col("c").cast("double")
    sums = _aggregate(
        ranked, by,
        F.sum(F.col("c_a") * F.col("rank")).alias("r_a"),
        F.sum("c_a").alias("n_a"), F.sum("c_b").alias("n_b"),
        F.sum(c * c * c - c).alias("ties")).fillna(0, subset=["n_a", "n_b"])
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    u = F.when((na > 0) & (nb > 0), F.col("r_a") - na * (na + 1) / 2)
    sigma = F.sqrt(na * nb / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    staged = sums.select(*by, F.col("n_a").cast("long").alias("n_a"),
                         F.col("n_b").cast("long").alias("n_b"),
                         u.alias("u_stat"), F.when(u.isNotNull(), sigma).alias("_sigma"))
    z = (F.abs(F.col("u_stat") - F.col("n_a") * F.col("n_b") / 2) - 0.5) / F.col("_sigma")
    p = F.when(F.col("_sigma") > 0, normal_two_sided_p(z))
    return staged.select(*by, "n_a", "n_b", "u_stat", p.alias("p_value"))


def auc_from_ranks(df: DataFrame, score: str, label: str) -> DataFrame:
    """Area under the ROC curve of ``score`` for a 0/1 ``label`` (ties count one half), as
    ``U / (n_pos n_neg)`` of the rank-sum test. Output: one row ``auc``."""
    mw = mann_whitney(df, score, label, 1, 0)
    return mw.select(F.try_divide(F.col("u_stat"), F.col("n_a") * F.col("n_b")).alias("auc"),
                     "n_a", "n_b")

