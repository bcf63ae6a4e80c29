"""Rolling interquartile bands over ordered metric series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def iqr_bands(series: DataFrame, value: str = "value", order: str = "ts",
              partition: list[str] = ("metric",), a: float = 5.0, n: int = 4,
              causal: bool = False) -> DataFrame:
    """Add ``q25, q75, iqr, low, up`` to each row of each series.

    ``q25``/``q75`` are linearly interpolated quartiles of the previous ``n`` rows (null unless all
    ``n`` exist and are non-null). Raw bounds ``q25 - a iqr`` and ``q75 + a iqr`` are then smoothed
    by the mean of the non-null raw bounds over a frame of rows: centred (``-(n//2) .. (n-1)//2``)
    for display, or ending at the current row (``-(n//2) .. 0``) when ``causal`` so that no later
    value enters the band a point is checked against.

    Series are partitioned by ``partition`` (one metric's buckets), whose length is bounded by the
    calendar span divided by the bucket width, not by the number of events.
    """
    part = list(partition)
    prev = Window.partitionBy(*part).orderBy(order).rowsBetween(-n, -1)
    v = F.col(value).cast("double")
    full = F.count(v).over(prev) == n
    staged = (series
              .withColumn("q25", F.when(full, F.percentile(v, 0.25).over(prev)))
              .withColumn("q75", F.when(full, F.percentile(v, 0.75).over(prev)))
              .withColumn("iqr", F.col("q75") - F.col("q25"))
              .withColumn("_low", F.col("q25") - F.lit(a) * F.col("iqr"))
              .withColumn("_up", F.col("q75") + F.lit(a) * F.col("iqr")))
    hi = 0 if causal else (n - 1) // 2
    smooth = Window.partitionBy(*part).orderBy(order).rowsBetween(-(n // 2), hi)
    return (staged.withColumn("low", F.avg("_low").over(smooth))
            .withColumn("up", F.avg("_up").over(smooth))
            .drop("_low", "_up"))


def outside_band(value: str = "value") -> Column:
    """True when the value lies strictly outside ``[low, up]``; false when anything is null."""
    v = F.col(value)
    known = v.isNotNull() & F.col("low").isNotNull() & F.col("up").isNotNull()
    return F.when(known, (v < F.col("low")) | (v > F.col("up"))).otherwise(F.lit(False))
