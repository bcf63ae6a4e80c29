"""Order statistics of large groups: the value at a rank, found without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

# A group's values are counted in STEP * STEP ranges.
STEP = 32


def _range_of(value: str, cuts: str, coarse: str) -> Column:
    """How many of the sorted ``cuts`` are below the value: first it is compared with every ``STEP``-th one, ``coarse``, then with
    those between two of them."""
    below = F.size(F.filter(coarse, lambda x: x < F.col(value)))
    between = F.slice(cuts, below * STEP + 1, F.lit(STEP - 1))
    return below * STEP + F.size(F.filter(between, lambda x: x < F.col(value)))


def value_at_rank(values: DataFrame, keys: Sequence[str], ranks: DataFrame) -> DataFrame:
    """For each row of ``ranks`` (*keys, rank) the smallest value up to which the weights of its group add up to ``rank``.

    ``values`` (*keys, value: double, weight: long) may repeat values; it is read three times, so store it if it is costly. Output:
    ``*keys, rank, value, below, tied``, the last two being the weight of all smaller values and of this one. A group without that
    much weight has no row, nor has one with a null key.

    Each group is cut at approximate quantiles into about a thousand ranges, whose exact weights tell which of them holds the rank. Only the
    values of that range are put in order."""
    keys = list(keys)
    probabilities = [i / STEP ** 2 for i in range(1, STEP ** 2)]
    # stored, as Spark can then split a large group in the join with it
    cuts = materialize(values.groupBy(*keys).agg(F.percentile_approx("value", probabilities, 4 * STEP ** 2).alias("_cuts"))
                       .withColumn("_coarse", F.filter("_cuts", lambda x, i: i % STEP == STEP - 1)))
    ranged = values.join(cuts, keys).withColumn("_range", _range_of("value", "_cuts", "_coarse")).drop("_cuts", "_coarse")
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("weight").alias("_weight"))
    upto = lambda order: Window.partitionBy(*keys, "rank").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    chosen = (totals.join(ranks, keys).withColumn("_upto", F.sum("_weight").over(upto("_range")))
              .where((F.col("_upto") >= F.col("rank")) & (F.col("_upto") - F.col("_weight") < F.col("rank")))
              .select(*keys, "_range", "rank", (F.col("_upto") - F.col("_weight")).alias("_before")))
    return (ranged.join(chosen, [*keys, "_range"]).groupBy(*keys, "rank", "_before", "value").agg(F.sum("weight").alias("tied"))
            .withColumn("_upto", F.col("_before") + F.sum("tied").over(upto("value")))
            .where((F.col("_upto") >= F.col("rank")) & (F.col("_upto") - F.col("tied") < F.col("rank")))
            .select(*keys, "rank", "value", (F.col("_upto") - F.col("tied")).alias("below"), "tied"))
