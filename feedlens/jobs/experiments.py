"""Experiment jobs: the unit table, group summaries, two-sample tests of user CTR, smoothed and
linearized CTR, bootstrap, buckets, A/A resampling and the combined A/B analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.calendar import AA_WEEK, LAST_DAY, TEST_WEEK
from feedlens.jobs.common import feed_log, output_location
from feedlens.operators.aggregates import density_curve, histogram
from feedlens.operators.two_sample import mann_whitney as mann_whitney_test
from feedlens.operators.two_sample import student_ttest as student_test
from feedlens.operators.two_sample import welch_ttest as welch_test
from feedlens.plans import experiments as X
from feedlens.session import materialize

CONTROL, TREATMENT = 1, 2
AA_GROUPS = (2, 3)
PAIRS = [(0, 3), (1, 2)]
ALL_GROUPS = [0, 1, 2, 3, 4]


def _units(spark, data_dir, week=TEST_WEEK, groups=None) -> DataFrame:
    feed = feed_log(spark, data_dir)
    return X.user_ctr(feed, week[0], week[1], groups)


def experiment_user_ctr(spark: SparkSession, data_dir: str, start=TEST_WEEK[0], end=TEST_WEEK[1]) -> DataFrame:
    """Likes, views and CTR per user and experiment group over a date range."""
    return _units(spark, data_dir, (start, end))


_UNITS = """units AS (
  SELECT exp_group, user_id, CAST(count_if(action = 'like') AS BIGINT) AS likes,
         CAST(count_if(action = 'view') AS BIGINT) AS views,
         count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1, 2)"""
_TEST_UNITS = _UNITS.format(start="2026-03-09", end="2026-03-15")
_AA_UNITS = _UNITS.format(start="2026-03-02", end="2026-03-08")

EXPERIMENT_USER_CTR_SQL = "WITH " + _TEST_UNITS + " SELECT * FROM units"


def experiment_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment group: users, users with views, mean user CTR and pooled CTR."""
    return X.group_summary(_units(spark, data_dir))


EXPERIMENT_GROUP_SUMMARY_SQL = "WITH " + _TEST_UNITS + """
SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(count(ctr) AS BIGINT) AS users_with_views,
       avg(ctr) AS mean_ctr, sum(likes) / NULLIF(sum(views), 0) AS pooled_ctr
FROM units GROUP BY 1
"""


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Welch t-test of user CTR, control group 1 against group 2, test week."""
    return welch_test(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), "ctr", "exp_group", CONTROL, TREATMENT)


def student_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided pooled-variance Student t-test of user CTR, group 1 against group 2."""
    return student_test(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), "ctr", "exp_group", CONTROL, TREATMENT)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Mann–Whitney test of user CTR, group 1 against group 2, test week."""
    return mann_whitney_test(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), "ctr", "exp_group",
                             CONTROL, TREATMENT)


# --- SQL for the oracles: p-values by Simpson's rule on the densities --------------------

_SIMPSON = "(SELECT i, CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w FROM range(0, 2001) r(i))"


def _t_pvalue_sql(t: str, df: str) -> str:
    """Two-sided Student t tail: 1 - 2 * integral over [0, |t|] for |t| < 1, otherwise
    2 * integral over [|t|, inf) with x = |t| / u. With few degrees of freedom the tail is too long for that, and the integral runs over
    the angle a = atan(sqrt(df) / x) instead, with steps that shrink towards 0."""
    angle = f"atan(sqrt({df}) / greatest(abs({t}), 1e-300))"
    few = (f"2 * exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt(pi()) * (SELECT sum(CASE WHEN i = 0 THEN 0 ELSE "
           f"w * sin({angle} * (i / 2000.0) ^ 4) ^ ({df} - 1) * 4 * (i / 2000.0) ^ 3 END) * {angle} / 2000.0 / 3 FROM {_SIMPSON})")
    dens = (f"exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2) - 0.5 * ln({df} * pi()) "
            f"- ({df} + 1) / 2 * ln(1 + {{x}} * {{x}} / {df}))")
    near = dens.format(x=f"(abs({t}) * i / 2000.0)")
    far = dens.format(x=f"(abs({t}) / (i / 2000.0))")
    return (f"CASE WHEN {t} IS NULL THEN NULL WHEN {df} < 10 THEN {few} WHEN abs({t}) < 1 THEN "
            f"1 - 2 * (SELECT sum(w * {near}) * abs({t}) / 2000.0 / 3 FROM {_SIMPSON}) "
            f"ELSE 2 * (SELECT sum(CASE WHEN i = 0 THEN 0 ELSE w * {far} * abs({t}) / ((i / 2000.0) * (i / 2000.0)) END) "
            f"/ 2000.0 / 3 FROM {_SIMPSON}) END")


def _z_pvalue_sql(z: str) -> str:
    """Two-sided normal tail ``min(1, erfc(z / sqrt 2))`` for the statistic z."""
    dens = "exp(-0.5 * {x} * {x}) / sqrt(2 * pi())"
    near = dens.format(x=f"({z} * i / 2000.0)")
    far = dens.format(x=f"({z} / (i / 2000.0))")
    return (f"CASE WHEN {z} IS NULL THEN NULL WHEN {z} <= 0 THEN 1.0 WHEN {z} < 1 THEN "
            f"1 - 2 * (SELECT sum(w * {near}) * {z} / 2000.0 / 3 FROM {_SIMPSON}) "
            f"ELSE 2 * (SELECT sum(CASE WHEN i = 0 THEN 0 ELSE w * {far} * {z} / ((i / 2000.0) * (i / 2000.0)) END) "
            f"/ 2000.0 / 3 FROM {_SIMPSON}) END")


def _moments_sql(src: str, value: str, group: str, a, b, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    return f"""SELECT {keys}count({value}) FILTER (WHERE {group} = {a!r}) AS n_a, count({value}) FILTER (WHERE {group} = {b!r}) AS n_b,
       avg({value}) FILTER (WHERE {group} = {a!r}) AS m_a, avg({value}) FILTER (WHERE {group} = {b!r}) AS m_b,
       var_samp({value}) FILTER (WHERE {group} = {a!r}) AS v_a, var_samp({value}) FILTER (WHERE {group} = {b!r}) AS v_b
FROM {src} {"GROUP BY " + by if by else ""}"""


def welch_sql(src: str, value: str, group: str, a, b, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    return f"""SELECT {keys}n_a, n_b, t_stat, df, {_t_pvalue_sql('t_stat', 'df')} AS p_value FROM (
  SELECT {keys}CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b,
         CASE WHEN n_a >= 2 AND n_b >= 2 AND v_a / n_a + v_b / n_b > 0 THEN (m_a - m_b) / sqrt(v_a / n_a + v_b / n_b) END AS t_stat,
         CASE WHEN n_a >= 2 AND n_b >= 2 AND v_a / n_a + v_b / n_b > 0 THEN
           (v_a / n_a + v_b / n_b) ^ 2 / ((v_a / n_a) ^ 2 / (n_a - 1) + (v_b / n_b) ^ 2 / (n_b - 1)) END AS df
  FROM ({_moments_sql(src, value, group, a, b, by)}))"""


def student_sql(src: str, value: str, group: str, a, b, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    vp = "(((n_a - 1) * v_a + (n_b - 1) * v_b) / (n_a + n_b - 2))"
    return f"""SELECT {keys}n_a, n_b, t_stat, df, {_t_pvalue_sql('t_stat', 'df')} AS p_value FROM (
  SELECT {keys}CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b,
         CASE WHEN n_a >= 2 AND n_b >= 2 AND {vp} > 0 THEN (m_a - m_b) / sqrt({vp} * (1.0 / n_a + 1.0 / n_b)) END AS t_stat,
         CASE WHEN n_a >= 2 AND n_b >= 2 AND {vp} > 0 THEN CAST(n_a + n_b - 2 AS DOUBLE) END AS df
  FROM ({_moments_sql(src, value, group, a, b, by)}))"""


def mann_whitney_sql(src: str, value: str, group: str, a, b, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    part_v = f"PARTITION BY {by + ', ' if by else ''}{value}"
    return f"""SELECT {keys}n_a, n_b, u_stat, CASE WHEN sigma > 0 THEN {_z_pvalue_sql('((abs(u_stat - n_a * n_b / 2.0) - 0.5) / sigma)')} END AS p_value FROM (
  SELECT {keys}n_a, n_b, u_stat,
         CASE WHEN u_stat IS NOT NULL THEN sqrt(n_a * n_b / 12.0 * (n_a + n_b + 1 - ties / ((n_a + n_b) * (n_a + n_b - 1.0)))) END AS sigma
  FROM (SELECT {keys}CAST(count(*) FILTER (WHERE g = 'a') AS BIGINT) AS n_a, CAST(count(*) FILTER (WHERE g = 'b') AS BIGINT) AS n_b,
               CASE WHEN count(*) FILTER (WHERE g = 'a') > 0 AND count(*) FILTER (WHERE g = 'b') > 0 THEN
                 sum(r) FILTER (WHERE g = 'a') - count(*) FILTER (WHERE g = 'a') * (count(*) FILTER (WHERE g = 'a') + 1) / 2.0 END AS u_stat,
               sum(CASE WHEN first_in_tie THEN CAST(k AS DOUBLE) ^ 3 - k ELSE 0 END) AS ties
        FROM (SELECT {keys}CASE WHEN {group} = {a!r} THEN 'a' ELSE 'b' END AS g,
                     rank() OVER ({part} ORDER BY {value}) + (count(*) OVER ({part_v}) - 1) / 2.0 AS r,
                     count(*) OVER ({part_v}) AS k,
                     row_number() OVER ({part_v}) = 1 AS first_in_tie
              FROM {src} WHERE {value} IS NOT NULL AND {group} IN ({a!r}, {b!r}))
        {"GROUP BY " + by if by else ""}))"""


_AB = "(SELECT * FROM units WHERE exp_group IN (1, 2))"
WELCH_TTEST_SQL = "WITH " + _TEST_UNITS + "\n" + welch_sql(_AB, "ctr", "exp_group", 1, 2)
STUDENT_TTEST_SQL = "WITH " + _TEST_UNITS + "\n" + student_sql(_AB, "ctr", "exp_group", 1, 2)
MANN_WHITNEY_SQL = "WITH " + _TEST_UNITS + "\n" + mann_whitney_sql(_AB, "ctr", "exp_group", 1, 2)


def smoothed_ctr(spark: SparkSession, data_dir: str, alpha: float = 5.0) -> DataFrame:
    """Smoothed user CTR pulled toward the pooled CTR of the user's own group (groups 1 and 2)."""
    return X.smoothed_ctr(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), alpha)


_SMOOTHED_CTE = """smoothed AS (SELECT u.exp_group, user_id, likes, views,
                    (likes + 5 * g.pooled) / (views + 5) AS smoothed_ctr
             FROM units u JOIN (SELECT exp_group, sum(likes) / NULLIF(sum(views), 0) AS pooled FROM units GROUP BY 1) g
             ON g.exp_group = u.exp_group WHERE u.exp_group IN (1, 2))"""
_SMOOTHED = _TEST_UNITS + ",\n" + _SMOOTHED_CTE
SMOOTHED_CTR_SQL = "WITH " + _SMOOTHED + " SELECT * FROM smoothed"


def smoothed_ctr_tests(spark: SparkSession, data_dir: str, alpha: float = 5.0) -> DataFrame:
    """Mann–Whitney and Welch tests of smoothed user CTR, group 1 against group 2."""
    sm = X.smoothed_ctr(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), alpha)
    return X.test_rows(sm, "smoothed_ctr", "exp_group", CONTROL, TREATMENT).select(
        "method", "n_a", "n_b", "statistic", "p_value")


SMOOTHED_CTR_TESTS_SQL = "WITH " + _SMOOTHED + f"""
SELECT 'welch' AS method, n_a, n_b, t_stat AS statistic, p_value FROM ({welch_sql('smoothed', 'smoothed_ctr', 'exp_group', 1, 2)})
UNION ALL
SELECT 'mannwhitney', n_a, n_b, u_stat, p_value FROM ({mann_whitney_sql('smoothed', 'smoothed_ctr', 'exp_group', 1, 2)})
"""


def poisson_bootstrap(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = 42) -> DataFrame:
    """Poisson bootstrap of the pooled CTR of groups 1 and 2."""
    return X.poisson_bootstrap(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), replicates, seed)


def _poisson_cdf_sql() -> str:
    from feedlens.functions.columns import POISSON1_CDF
    return " + ".join(f"CAST(q >= {c!r} AS INTEGER)" for c in POISSON1_CDF)


_BOOT_CTE = f"""draws AS (SELECT exp_group, user_id, likes, views, r AS replicate,
                 ('0x' || substr(md5('42:' || r || ':' || user_id), 1, 8))::BIGINT / 4294967296.0 AS q
          FROM units, range(1, 2001) t(r) WHERE exp_group IN (1, 2)),
weighted AS (SELECT exp_group, replicate, likes, views, {_poisson_cdf_sql()} AS w FROM draws),
boot AS (SELECT exp_group, CAST(replicate AS INTEGER) AS replicate, CAST(sum(w) AS BIGINT) AS weight_sum,
                sum(w * likes) / NULLIF(sum(w * views), 0) AS ctr
         FROM weighted GROUP BY 1, 2)"""
_BOOT = _TEST_UNITS + ",\n" + _BOOT_CTE
POISSON_BOOTSTRAP_SQL = "WITH " + _BOOT + " SELECT * FROM boot"


def bootstrap_difference(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = 42) -> DataFrame:
    """Difference of bootstrap pooled CTR between groups 1 and 2 with a 95% percentile interval."""
    reps = X.poisson_bootstrap(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), replicates, seed)
    return X.bootstrap_difference(materialize(reps), CONTROL, TREATMENT)


BOOTSTRAP_DIFFERENCE_SQL = "WITH " + _BOOT + f""",
d AS (SELECT a.ctr - b.ctr AS diff FROM boot a JOIN boot b ON a.replicate = b.replicate
      WHERE a.exp_group = 1 AND b.exp_group = 2 AND a.ctr IS NOT NULL AND b.ctr IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS replicates, avg(diff) AS mean_diff,
       quantile_cont(diff, 0.025) AS ci_low, quantile_cont(diff, 0.975) AS ci_high,
       (SELECT p_value FROM ({mann_whitney_sql('boot', 'ctr', 'exp_group', 1, 2)})) AS mw_p_value
FROM d
"""


def bucket_metrics(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    """Users of groups 1 and 2 hashed into 50 buckets: pooled CTR and exact 0.9 quantile of CTR."""
    return X.bucket_metrics(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), buckets)


_BUCKETS_CTE = """hb AS (SELECT *, CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 50 AS INTEGER) AS bucket
       FROM units WHERE exp_group IN (1, 2)),
rk AS (SELECT exp_group, bucket, ctr, row_number() OVER (PARTITION BY exp_group, bucket ORDER BY ctr) AS rn,
              count(*) OVER (PARTITION BY exp_group, bucket) AS n FROM hb WHERE ctr IS NOT NULL),
q9 AS (SELECT exp_group, bucket, ctr AS ctr9 FROM rk WHERE rn = least(floor(n * 9 / 10) + 1, n)),
bm AS (SELECT hb.exp_group, hb.bucket, CAST(count(*) AS BIGINT) AS users,
              sum(likes) / NULLIF(sum(views), 0) AS bucket_ctr, any_value(q9.ctr9) AS ctr9
       FROM hb LEFT JOIN q9 ON q9.exp_group = hb.exp_group AND q9.bucket = hb.bucket GROUP BY 1, 2)"""
_BUCKETS = _TEST_UNITS + ",\n" + _BUCKETS_CTE
BUCKET_METRICS_SQL = "WITH " + _BUCKETS + " SELECT * FROM bm"


def bucket_tests(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    """Welch and Mann–Whitney tests of bucket CTR, group 1 against group 2."""
    bm = X.bucket_ctr(_units(spark, data_dir, groups=[CONTROL, TREATMENT]), buckets)
    return X.test_rows(bm, "bucket_ctr", "exp_group", CONTROL, TREATMENT).select(
        "method", "n_a", "n_b", "statistic", "p_value")


BUCKET_TESTS_SQL = "WITH " + _BUCKETS + f"""
SELECT 'welch' AS method, n_a, n_b, t_stat AS statistic, p_value FROM ({welch_sql('bm', 'bucket_ctr', 'exp_group', 1, 2)})
UNION ALL
SELECT 'mannwhitney', n_a, n_b, u_stat, p_value FROM ({mann_whitney_sql('bm', 'bucket_ctr', 'exp_group', 1, 2)})
"""


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearized likes per user for the group pairs (0, 3) and (1, 2)."""
    lin = X.linearized_likes(_units(spark, data_dir), PAIRS)
    return lin.select("pair", "exp_group", "user_id", "linearized_likes")


_LIN = _TEST_UNITS + """,
pairs AS (SELECT * FROM (VALUES ('0-3', 0, 3), ('1-2', 1, 2)) p(pair, c, t)),
lin AS (SELECT p.pair, u.exp_group, u.user_id, CASE WHEN u.exp_group = p.c THEN 'a' ELSE 'b' END AS role,
               u.likes - cc.c_ctr * u.views AS linearized_likes, u.ctr
        FROM pairs p JOIN units u ON u.exp_group IN (p.c, p.t)
        JOIN (SELECT exp_group, sum(likes) / NULLIF(sum(views), 0) AS c_ctr FROM units GROUP BY 1) cc ON cc.exp_group = p.c)"""
LINEARIZED_LIKES_SQL = "WITH " + _LIN + " SELECT pair, exp_group, user_id, linearized_likes FROM lin"


def linearization_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group pair: Student t-test on raw CTR beside Welch t-test on linearized likes."""
    return X.linearization_comparison(_units(spark, data_dir), PAIRS)


LINEARIZATION_COMPARISON_SQL = "WITH " + _LIN + f"""
SELECT pair, 'student_ctr' AS method, n_a, n_b, t_stat AS statistic, p_value FROM ({student_sql('lin', 'ctr', 'role', 'a', 'b', 'pair')})
UNION ALL
SELECT pair, 'welch_linearized', n_a, n_b, t_stat, p_value FROM ({welch_sql('lin', 'linearized_likes', 'role', 'a', 'b', 'pair')})
"""


def linearized_ctr_experiment(spark: SparkSession, data_dir: str, side_location: str | None = None) -> DataFrame:
    """Experiment report for the pairs (0, 3) and (1, 2): Student t-test on user CTR beside Welch
    t-test on linearized likes, statistics oriented control minus treatment. The linearized
    units are kept as a side table for inspection."""
    units = materialize(_units(spark, data_dir))
    lin = X.linearized_likes(units, PAIRS)
    side = output_location(spark, data_dir, "linearized_likes", side_location)
    lin.select("pair", "exp_group", "user_id", "linearized_likes").write.mode("overwrite").parquet(side)
    return X.linearization_comparison(units, PAIRS).select("pair", "method", "statistic", "p_value")


LINEARIZED_CTR_EXPERIMENT_SQL = ("SELECT pair, method, statistic, p_value FROM ("
                                 + LINEARIZATION_COMPARISON_SQL + ")")


def experiment_metric_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch and Mann–Whitney tests of views, likes and CTR for every pair of the five groups."""
    return X.experiment_metric_tests(_units(spark, data_dir), ALL_GROUPS)


_PAIRS_ALL = ", ".join(f"({a}, {b})" for a in range(5) for b in range(5) if a < b)
EXPERIMENT_METRIC_TESTS_SQL = "WITH " + _TEST_UNITS + f""",
pp AS (SELECT * FROM (VALUES {_PAIRS_ALL}) p(group_a, group_b)),
long AS (SELECT group_a, group_b, CASE WHEN exp_group = group_a THEN 'a' ELSE 'b' END AS role, m.metric, m.value
         FROM pp JOIN units u ON u.exp_group IN (group_a, group_b),
         (SELECT 'views' AS metric UNION ALL SELECT 'likes' UNION ALL SELECT 'ctr') mm,
         LATERAL (SELECT mm.metric, CASE mm.metric WHEN 'views' THEN CAST(u.views AS DOUBLE)
                                                   WHEN 'likes' THEN CAST(u.likes AS DOUBLE) ELSE u.ctr END AS value) m)
SELECT group_a, group_b, metric, 'welch' AS method, n_a, n_b, t_stat AS statistic, p_value
FROM ({welch_sql('long', 'value', 'role', 'a', 'b', 'group_a, group_b, metric')})
UNION ALL
SELECT group_a, group_b, metric, 'mannwhitney', n_a, n_b, u_stat, p_value
FROM ({mann_whitney_sql('long', 'value', 'role', 'a', 'b', 'group_a, group_b, metric')})
"""


def experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users gain or lose from the new recommendation algorithm: the effect on likes within each gender, age band, OS, source and
    country, group 1 (control) against group 2 in the test week."""
    return X.segment_effects(feed_log(spark, data_dir), *TEST_WEEK, CONTROL, TREATMENT)


EXPERIMENT_SEGMENT_EFFECTS_SQL = """WITH r AS (
  SELECT *, CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) AS age_band FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2026-03-09' AND DATE '2026-03-15' AND exp_group IN (1, 2)),
l AS (SELECT 'gender' AS dimension, CAST(gender AS VARCHAR) AS level, exp_group, user_id, action FROM r
      UNION ALL SELECT 'age_band', age_band, exp_group, user_id, action FROM r
      UNION ALL SELECT 'os', os, exp_group, user_id, action FROM r
      UNION ALL SELECT 'source', source, exp_group, user_id, action FROM r
      UNION ALL SELECT 'country', country, exp_group, user_id, action FROM r),
u AS (SELECT dimension, coalesce('=' || level, '') AS name, any_value(level) AS level, exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
      FROM l GROUP BY dimension, name, exp_group, user_id),
c AS (SELECT dimension, name, any_value(level) AS level, CAST(count_if(exp_group = 1) AS BIGINT) AS users_control, CAST(count_if(exp_group = 2) AS BIGINT) AS users_treatment,
             sum(likes) FILTER (WHERE exp_group = 1) / NULLIF(sum(views) FILTER (WHERE exp_group = 1), 0) AS ctr_control,
             sum(likes) FILTER (WHERE exp_group = 2) / NULLIF(sum(views) FILTER (WHERE exp_group = 2), 0) AS ctr_treatment
      FROM u GROUP BY 1, 2),
lin AS (SELECT u.dimension || ':' || u.name AS segment, exp_group, likes - ctr_control * views AS value FROM u JOIN c ON c.dimension = u.dimension AND c.name = u.name),
t AS (""" + welch_sql("lin", "value", "exp_group", 1, 2, "segment") + """)
SELECT c.dimension, c.level, users_control, users_treatment, ctr_control, ctr_treatment, t_stat, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(1, p_value * (SELECT count(p_value) FROM t)) END AS p_adjusted
FROM c LEFT JOIN t ON t.segment = c.dimension || ':' || c.name
"""


def metric_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """User CTR per group (1 and 2) as counts on 50 shared equal-width bins."""
    units = _units(spark, data_dir, groups=[CONTROL, TREATMENT])
    return histogram(units, "ctr", ["exp_group"], bins)


METRIC_HISTOGRAM_SQL = "WITH " + _TEST_UNITS + """,
v AS (SELECT exp_group, ctr FROM units WHERE exp_group IN (1, 2) AND ctr IS NOT NULL),
r AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM v),
b AS (SELECT exp_group, CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((ctr - lo) / ((hi - lo) / 50.0)) + 1, 50) END AS INTEGER) AS bin,
             lo, (hi - lo) / 50.0 AS w FROM v, r)
SELECT exp_group, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, CAST(count(*) AS BIGINT) AS users
FROM b GROUP BY exp_group, bin, lo, w
"""


# --- A/A resampling ---------------------------------------------------------------------


def _aa_pvalues(spark, data_dir, n, replicates, seed) -> DataFrame:
    units = _units(spark, data_dir, AA_WEEK, list(AA_GROUPS))
    return X.aa_resample(units, AA_GROUPS[0], AA_GROUPS[1], n, replicates, seed)


def experiment_duration_plan(spark: SparkSession, data_dir: str, last_day=LAST_DAY) -> DataFrame:
    """Plan the next experiment: the smallest effect on likes, views or CTR that two groups would reveal after 1 to 28 days."""
    return X.duration_plan(feed_log(spark, data_dir), last_day)


EXPERIMENT_DURATION_PLAN_SQL = """
WITH d AS (SELECT CAST(i AS INTEGER) AS days FROM range(1, 29) t(i)),
u AS (SELECT days, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
      FROM d JOIN feed_actions ON CAST(time AS DATE) BETWEEN DATE '2026-04-27' - days AND DATE '2026-04-26' GROUP BY ALL),
v AS (SELECT days, 'likes' AS metric, CAST(likes AS DOUBLE) AS v FROM u UNION ALL SELECT days, 'views', views FROM u
      UNION ALL SELECT days, 'ctr', likes / NULLIF(views, 0) FROM u),
s AS (SELECT d.days, m.metric, CAST(count(v) AS BIGINT) AS users, avg(v) AS mean, stddev_samp(v) AS sd
      FROM d CROSS JOIN (VALUES ('likes'), ('views'), ('ctr')) m(metric) LEFT JOIN v ON v.days = d.days AND v.metric = m.metric GROUP BY ALL)
SELECT *, 100 * 2.801585 * sd * sqrt(2 / (users / 5)) / NULLIF(mean, 0) AS min_effect_pct FROM s
"""


def aa_resample(spark: SparkSession, data_dir: str, n: int = 500, replicates: int = 10000,
                seed: int = 42) -> DataFrame:
    """A/A resampling of groups 2 and 3 in the week before the test: Welch's t-test per replicate."""
    return _aa_pvalues(spark, data_dir, n, replicates, seed)


def aa_false_positive_rate(spark: SparkSession, data_dir: str, n: int = 500, replicates: int = 10000,
                           seed: int = 42) -> DataFrame:
    """Share of A/A resample p-values at or below 0.05, in percent."""
    return X.false_positive_rate(_aa_pvalues(spark, data_dir, n, replicates, seed))


def pvalue_density(spark: SparkSession, data_dir: str, n: int = 500, replicates: int = 10000,
                   seed: int = 42) -> DataFrame:
    """Kernel density of the A/A resample p-values on the grid 0, 0.01, ..., 1."""
    return density_curve(_aa_pvalues(spark, data_dir, n, replicates, seed), "p_value", 101)


def aa_split_check(spark: SparkSession, data_dir: str, n: int = 500, replicates: int = 10000,
                   seed: int = 42, side_location: str | None = None) -> DataFrame:
    """A/A check of the split: full-sample Welch test of groups 2 and 3 in the week before the
    test and the false-positive share over resamples; resample p-values are kept as a side table."""
    units = materialize(_units(spark, data_dir, AA_WEEK, list(AA_GROUPS)))
    full = welch_test(units, "ctr", "exp_group", AA_GROUPS[0], AA_GROUPS[1])
    pvalues = X.aa_resample(units, AA_GROUPS[0], AA_GROUPS[1], n, replicates, seed)
    side = f"{output_location(spark, data_dir, 'aa_resample_pvalues', side_location)}/n={n}_r={replicates}_seed={seed}"
    pvalues.write.mode("overwrite").parquet(side)
    stored = spark.read.parquet(side)
    fpr = X.false_positive_rate(stored).select("fpr_pct")
    return full.select("n_a", "n_b", "t_stat", "p_value", F.lit(replicates).cast("long").alias("replicates"),
                       F.when((F.col("n_a") >= n) & (F.col("n_b") >= n), fpr.scalar()).alias("fpr_pct"))


def ab_ctr_experiment(spark: SparkSession, data_dir: str, buckets: int = 50, replicates: int = 2000,
                      seed: int = 42) -> DataFrame:
    """A/B analysis of user CTR (group 1 against 2, test week) by raw, smoothed, bootstrap and
    bucketed methods: one row per method."""
    units = materialize(_units(spark, data_dir, groups=[CONTROL, TREATMENT]))
    null = F.lit(None).cast("double")

    def tests(df, value, suffix):
        return X.test_rows(df, value, "exp_group", CONTROL, TREATMENT).select(
            F.concat(F.col("method"), F.lit(suffix)).alias("method"), "statistic", "p_value",
            null.alias("ci_low"), null.alias("ci_high"))

    raw = tests(units, "ctr", "_ctr")
    smooth = tests(X.smoothed_ctr(units), "smoothed_ctr", "_smoothed")
    bucket = tests(X.bucket_metrics(units, buckets), "bucket_ctr", "_bucket")
    boot = X.bootstrap_difference(materialize(X.poisson_bootstrap(units, replicates, seed)), CONTROL, TREATMENT).select(
        F.lit("bootstrap").alias("method"), F.col("mean_diff").alias("statistic"), null.alias("p_value"),
        "ci_low", "ci_high")
    return raw.unionByName(smooth).unionByName(bucket).unionByName(boot)


_AA_SAMPLES = _AA_UNITS + """,
pool AS (SELECT * FROM units WHERE exp_group IN (2, 3) AND ctr IS NOT NULL),
sizes AS (SELECT exp_group, count(*) AS n FROM pool GROUP BY 1),
draws AS (SELECT CAST(r AS INTEGER) AS replicate, exp_group, user_id, ctr,
                 row_number() OVER (PARTITION BY r, exp_group
                                    ORDER BY ('0x' || substr(md5('42:' || r || ':' || user_id), 1, 8))::BIGINT, user_id) AS rn
          FROM pool, range(1, 10001) t(r)
          WHERE (SELECT count(*) FROM sizes WHERE n >= 500) = 2),
samp AS (SELECT * FROM draws WHERE rn <= 500),
aa AS (SELECT replicate, t_stat, p_value FROM (""" + welch_sql("samp", "ctr", "exp_group", 2, 3, "replicate") + """)
       WHERE n_a = 500 AND n_b = 500)"""

AA_RESAMPLE_SQL = "WITH " + _AA_SAMPLES + " SELECT * FROM aa"

_FPR = """(SELECT CAST(count(p_value) AS BIGINT) AS replicates, CAST(coalesce(count_if(p_value <= 0.05), 0) AS BIGINT) AS false_positives,
        round_even(100.0 * count_if(p_value <= 0.05) / NULLIF(count(p_value), 0) * 100, 0) / 100 AS fpr_pct FROM aa)"""

AA_FALSE_POSITIVE_RATE_SQL = "WITH " + _AA_SAMPLES + " SELECT * FROM " + _FPR

AA_SPLIT_CHECK_SQL = "WITH " + _AA_SAMPLES + f""",
full_test AS ({welch_sql("pool", "ctr", "exp_group", 2, 3)})
SELECT f.n_a, f.n_b, f.t_stat, f.p_value, CAST(10000 AS BIGINT) AS replicates,
       CASE WHEN f.n_a >= 500 AND f.n_b >= 500 THEN r.fpr_pct END AS fpr_pct
FROM full_test f, {_FPR} r
"""

PVALUE_DENSITY_SQL = "WITH " + _AA_SAMPLES + """,
st AS (SELECT count(p_value) AS m, stddev_samp(p_value) AS s FROM aa),
h AS (SELECT s * pow(m, -0.2) AS h FROM st WHERE m > 0 AND s > 0),
grid AS (SELECT CAST(round(i * 0.01, 10) AS DOUBLE) AS x FROM range(0, 101) t(i))
SELECT g.x, avg(exp(-pow((g.x - aa.p_value) / h.h, 2) / 2) / (h.h * sqrt(2 * pi()))) AS density
FROM grid g, h, aa WHERE aa.p_value IS NOT NULL GROUP BY g.x
"""


AB_CTR_EXPERIMENT_SQL = "WITH " + ",\n".join([_TEST_UNITS, _SMOOTHED_CTE, _BUCKETS_CTE, _BOOT_CTE]) + f""",
ab AS (SELECT * FROM units WHERE exp_group IN (1, 2)),
d AS (SELECT a.ctr - b.ctr AS diff FROM boot a JOIN boot b ON a.replicate = b.replicate
      WHERE a.exp_group = 1 AND b.exp_group = 2 AND a.ctr IS NOT NULL AND b.ctr IS NOT NULL)
SELECT 'welch_ctr' AS method, t_stat AS statistic, p_value, CAST(NULL AS DOUBLE) AS ci_low, CAST(NULL AS DOUBLE) AS ci_high
FROM ({welch_sql('ab', 'ctr', 'exp_group', 1, 2)})
UNION ALL SELECT 'mannwhitney_ctr', u_stat, p_value, NULL, NULL FROM ({mann_whitney_sql('ab', 'ctr', 'exp_group', 1, 2)})
UNION ALL SELECT 'welch_smoothed', t_stat, p_value, NULL, NULL FROM ({welch_sql('smoothed', 'smoothed_ctr', 'exp_group', 1, 2)})
UNION ALL SELECT 'mannwhitney_smoothed', u_stat, p_value, NULL, NULL FROM ({mann_whitney_sql('smoothed', 'smoothed_ctr', 'exp_group', 1, 2)})
UNION ALL SELECT 'welch_bucket', t_stat, p_value, NULL, NULL FROM ({welch_sql('bm', 'bucket_ctr', 'exp_group', 1, 2)})
UNION ALL SELECT 'mannwhitney_bucket', u_stat, p_value, NULL, NULL FROM ({mann_whitney_sql('bm', 'bucket_ctr', 'exp_group', 1, 2)})
UNION ALL SELECT 'bootstrap', avg(diff), NULL, quantile_cont(diff, 0.025), quantile_cont(diff, 0.975) FROM d
"""
