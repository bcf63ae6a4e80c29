"""Aggregation building blocks: stacked dimension slices, exact quantiles, histograms, densities."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnLike, as_col
from feedlens.operators.selection import value_at_rank
from feedlens.session import materialize


def date_window(ts: ColumnLike, start, end) -> Column:
    """Rows whose timestamp falls on a calendar date from ``start`` to ``end`` inclusive.

    Written as a half-open timestamp range so the Parquet reader can skip row groups.
    """
    lo = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
    return (as_col(ts) >= lo) & (as_col(ts) < hi)


def time_range(ts: ColumnLike, start, end) -> Column:
    """Half-open timestamp range ``[start, end)``; either end may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (as_col(ts) >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (as_col(ts) < F.lit(str(end)).cast("timestamp_ntz"))
    return cond


def dimension_slices(df: DataFrame, dims: list[str], measures: list[str],
                     keys: list[str] = ()) -> DataFrame:
    """Sum ``measures`` per value of each dimension separately, stacked into long form.

    Output: ``*keys, dimension, dimension_value, *measures``. One pass through grouping sets (an
    ``Expand``), not one scan per dimension. A null attribute is its own slice with a null value;
    ``grouping_id`` tells it apart from the columns a grouping set leaves out.
    """
    keys = list(keys)
    sets = [[*keys, d] for d in dims]
    grouped = df.groupingSets(sets, *keys, *dims).agg(
        F.grouping_id(*keys, *dims).alias("_gid"), *[F.sum(m).alias(m) for m in measures])
    n = len(dims)
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dimension = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("_gid") == gid, F.col(d).cast("string")).otherwise(value)
    return grouped.select(*keys, dimension.alias("dimension"), value.alias("dimension_value"),
                          *[F.col(m).cast("long").alias(m) for m in measures])


def exact_quantile(df: DataFrame, value: str, q: float, by: list[str],
                   name: str = "quantile") -> DataFrame:
    """The element at 1-based position ``min(floor(q n) + 1, n)`` of each group's ``n`` non-null
    numeric values sorted ascending, without interpolation. ``floor(q n)`` is taken in integers so that
    e.g. ``q = 0.9`` gives 10 on the values 1 to 10. Equal values are counted once, and no group is sorted in one task."""
    frac = Fraction(q).limit_denominator(1_000_000)
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(F.struct(*by).alias("_key"), F.col(value).cast("double").alias("value"))
                         .agg(F.count(F.lit(1)).alias("weight")))
    n = F.sum("weight")
    position = F.least(F.floor(n * F.lit(frac.numerator) / F.lit(frac.denominator)) + 1, n)
    found = value_at_rank(counts, ["_key"], counts.groupBy("_key").agg(position.alias("rank")))
    return found.select("_key.*", F.col("value").cast(df.schema[value].dataType).alias(name))


def histogram(df: DataFrame, value: str, by: list[str], bins: int) -> DataFrame:
    """Counts on ``bins`` shared, equal-width bins spanning the min and max of ``value`` over all
    rows. Bin k (1..bins) covers ``[lo + (k-1) w, lo + k w)``; the last also holds the max, and when
    ``hi = lo`` everything is in bin 1. Output: ``*by, bin, bin_low, bin_high, users``."""
    vals = df.where(F.col(value).isNotNull())
    rng = vals.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    near = F.floor((F.col(value) - F.col("_lo")) / w)
    # the division can round a value on an edge into the bin beside it
    exact = (near + 1 - F.when(F.col(value) < F.col("_lo") + near * w, 1).otherwise(0)
             + F.when(F.col(value) >= F.col("_lo") + (near + 1) * w, 1).otherwise(0))
    k = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(exact, F.lit(bins))).cast("int")
    binned = (vals.withColumn("_lo", rng.select("_lo").scalar())
              .withColumn("_hi", rng.select("_hi").scalar())
              .withColumn("bin", k))
    return (binned.groupBy(*by, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("users"))
            .select(*by, "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_low"),
                    (F.col("_lo") + F.col("bin") * w).alias("bin_high"),
                    "users"))


def density_curve(df: DataFrame, value: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density on the grid ``0, 1/(points-1), ..., 1`` with Scott-style bandwidth
    ``h = s * m^(-1/5)``. Each value contributes to every grid point (generated, not joined), and
    the contributions are averaged with map-side partial aggregation. Empty when there are no
    values or ``s = 0``."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    stats = vals.agg(F.count(F.lit(1)).alias("_m"), F.stddev_samp("_v").alias("_s")).where(
        (F.col("_m") > 0) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_m").cast("double"), F.lit(-0.2))
    step = 1.0 / (points - 1)
    grid = (vals.withColumn("_m", stats.select("_m").scalar())
            .withColumn("_s", stats.select("_s").scalar())
            .where(F.col("_m").isNotNull())
            .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))))
    x = F.round(F.col("_i") * F.lit(step), 10)
    kernel = F.exp(-F.pow((x - F.col("_v")) / h, 2) / 2) / (h * F.lit(math.sqrt(2 * math.pi)))
    return (grid.select(x.alias("x"), kernel.alias("_k"))
            .groupBy("x").agg(F.avg("_k").alias("density")))


def top_items_per_group(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """The ``k`` most frequent items per group (ties: smaller item first) with their share of the
    group's rows: ``group, rank, item, n, share``. Counts combine map-side; the per-group limit
    is planned as a group limit before the shuffle, so a group holding a large share of all
    rows sends only its local top ``k`` from each task."""
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(group).agg(F.sum("n").alias("_total"))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(item).asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, group).select(
        group, F.col("rank").cast("int").alias("rank"), item, "n",
        F.try_divide(F.col("n").cast("double"), F.col("_total")).alias("share"))


def rate_by_factor(df: DataFrame, outcome: Column, factors: dict[str, Column]) -> DataFrame:
    """Rate of a boolean ``outcome`` per level of each factor (a null level is its own row):
    ``factor, level, rows, hits, rate``. Each row is expanded to its factors and counted once."""
    levels = df.select(outcome.alias("_hit"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), expr.cast("string").alias("level"))
        for name, expr in factors.items()])).alias("_f"))
    return (levels.groupBy("_f.factor", "_f.level")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_hit").alias("hits"))
            .select("factor", "level", "rows", "hits",
                    F.try_divide(F.col("hits").cast("double"), F.col("rows")).alias("rate")))


def correlation_ranking(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Pearson correlation of each numeric feature with ``target`` over rows where the feature is
    not null, ranked by absolute value (ties by name, a constant feature last):
    ``feature, n, correlation, rank``. One aggregation over the stacked features."""
    long = df.select(F.col(target).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])).alias("_x")).select("_x.feature", "_x.value", "_y").where(
        F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                        F.corr("value", "_y").alias("correlation"))
    clean = stats.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
    # One row per feature: the list of features is short, ranked in a single small window.
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature"))
    return clean.select("feature", "n", "correlation", F.row_number().over(w).cast("int").alias("rank"))


def target_drivers(df: DataFrame, target: str, numbers: dict[str, Column], categories: dict[str, Column]) -> DataFrame:
    """Rank numbers and categories together by how much they tell about ``target``, a number or 0/1:
    ``feature, kind, n, strength, driver_rank``.

    ``strength`` (0 to 1) is the absolute correlation of a number, and the correlation ratio of a category: the root of the share
    of the target's variance that lies between its levels, which for a 0/1 target is Cramér's V. It is null if feature or target is constant. Rows
    count for the features that they have. All features are counted in one pass, a level being a row of a contingency table."""
    feature = lambda name, kind, number, level: F.struct(
        F.lit(name).alias("feature"), F.lit(kind).alias("kind"), number.cast("double").alias("x"), level.cast("string").alias("level"))
    none = F.lit(None)
    features = [*[feature(n, "number", c, none) for n, c in numbers.items()], *[feature(n, "category", none, c) for n, c in categories.items()]]
    # deviations from the overall mean keep the sums of squares small
    y = F.col(target).cast("double") - df.agg(F.avg(target)).scalar()
    rows = (df.where(F.col(target).isNotNull()).select(y.alias("y"), F.explode(F.array(*features)).alias("of")).select("y", "of.*")
            .where(F.col("x").isNotNull() | F.col("level").isNotNull()))
    levels = rows.groupBy("feature", "kind", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum"), F.sum(F.col("y") ** 2).alias("squares"), F.corr("x", "y").alias("correlation"),
        F.min("y").alias("least"), F.max("y").alias("most"))
    mean = F.sum("sum") / F.sum("n")
    between = F.sum(F.col("sum") ** 2 / F.col("n")) - F.sum("sum") * mean
    ratio = F.when((F.min("least") < F.max("most")) & (F.count(F.lit(1)) > 1), F.sqrt(F.greatest(F.lit(0.0), between) / (F.sum("squares") - F.sum("sum") * mean)))
    known = F.when(~F.isnan(F.max("correlation")), F.abs(F.max("correlation")))
    stats = levels.groupBy("feature", "kind").agg(
        F.sum("n").alias("n"), F.least(F.lit(1.0), F.when(F.col("kind") == "number", known).otherwise(ratio)).alias("strength"))
    # One row per feature: the list of features is short, ranked in a single small window.
    order = Window.orderBy(F.col("strength").desc_nulls_last(), "feature")
    return stats.select("feature", "kind", "n", "strength", F.row_number().over(order).cast("int").alias("driver_rank"))
