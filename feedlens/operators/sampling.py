"""Exact-size sampling without replacement by a seeded hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import text_hash_u32
from feedlens.session import materialize

_U32 = float(2 ** 32)
# Above this share of candidates a pre-filter saves too little to pay for its second pass.
PREFILTER_MAX_SHARE = 0.25
# Margin of the candidate threshold above the expected n-th smallest hash, in standard deviations.
PREFILTER_SIGMAS = 8.0
# Hashes computed by one task: some ten seconds of work, however many units there are.
HASHES_AT_ONCE = 20_000_000


def _hashed_text(seed: int, replicate: str, unit: str):
    return F.concat_ws(":", F.lit(str(seed)), F.col(replicate).cast("string"), F.col(unit).cast("string"))


def replicate_hash(seed: int, replicate: str, unit: str):
    """Portable hash of the text ``'seed:replicate:unit'`` (unsigned 32-bit)."""
    return text_hash_u32(_hashed_text(seed, replicate, unit))


def hash_digits(cut):
    """Text below which the MD5 digests lie whose ``replicate_hash`` is below ``cut``, a whole number up to 2^32. Hexadecimal
    texts sort as their numbers do, so digests are compared as they are and only those of candidates become numbers."""
    return F.when(cut < F.lit(2 ** 32), F.lpad(F.lower(F.hex(cut)), 8, "0")).otherwise(F.lit("g"))


def _candidate_share(n: int, size):
    """Share of a group of ``size`` units kept as candidates: the ``n``-th smallest of ``size``
    uniform hashes lies below it except with negligible probability (about eight standard
    deviations above its mean)."""
    margin = PREFILTER_SIGMAS * n ** 0.5 + 2 * PREFILTER_SIGMAS
    return F.least(F.lit(1.0), F.lit(max(n + margin, 0.0)) / size)


def smallest_hash_sample(units: DataFrame, unit: str, by: list[str], n: int, seed: int,
                         replicates: int) -> DataFrame:
    """For each replicate ``1..replicates`` and each ``by`` group, the ``n`` units with the smallest
    hash of ``'seed:replicate:unit'``, ties broken by the smaller unit. Output adds ``replicate``.

    Unit rows are spread over the cluster and expanded to their replicates inside their task. The
    per-(replicate, group) limit is a ranked window filtered by ``row_number <= n``, planned as a
    group limit before and after the shuffle.

    When groups are much larger than ``n`` (each group's candidate share is at most 25%), sorting every
    unit of every replicate would dominate, so only candidates whose hash lies below the group's
    share of the hash range are ranked. The result stays exact: candidates are checkpointed, and a
    (replicate, group) with fewer than ``min(n, N)`` of them is ranked again from all its units. Tasks
    are sized by their number of hashes, so more units make more tasks, not longer ones.
    The strategy is chosen from the group sizes (one small aggregate)."""
    by = list(by)
    keys = ["replicate", *by]
    parallelism = units.sparkSession.sparkContext.defaultParallelism
    sizes = units.groupBy(*by).agg(F.count(F.lit(1)).alias("_N"))
    largest, total = sizes.agg(F.max(_candidate_share(n, F.col("_N"))), F.sum("_N")).first()
    ordered = Window.partitionBy(*keys).orderBy("_h", unit)

    def top(df: DataFrame) -> DataFrame:
        return df.withColumn("_rn", F.row_number().over(ordered)).where(F.col("_rn") <= n)

    if largest is None or largest > PREFILTER_MAX_SHARE:
        expanded = (units.repartition(parallelism, unit)
                    .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
                    .withColumn("_h", replicate_hash(seed, "replicate", unit)))
        return top(expanded).drop("_rn", "_h")

    tasks = max(parallelism, -(-total * replicates // HASHES_AT_ONCE))
    cut = F.ceil(_candidate_share(n, F.col("_N")) * F.lit(_U32))
    base = (units.join(sizes.withColumn("_digits", hash_digits(cut)), by).repartition(tasks, unit)
            .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates)))))
    candidates = materialize(base.where(F.md5(_hashed_text(seed, "replicate", unit)) < F.col("_digits"))
                             .withColumn("_h", replicate_hash(seed, "replicate", unit)))
    # Every (replicate, group) key, including those without any candidate; one row per key.
    grid = sizes.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    found = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    short = (grid.join(found, keys, "left")
             .where(F.coalesce(F.col("_c"), F.lit(0)) < F.least(F.lit(n), F.col("_N")))
             .select(*keys))
    complete = candidates.join(F.broadcast(short), keys, "left_anti")
    # At most one row per (replicate, group): bounded by the parameters, so it is broadcast and
    # the expanded units are filtered in place instead of being shuffled for the join.
    redo = (base.join(F.broadcast(short), keys, "left_semi")
            .withColumn("_h", replicate_hash(seed, "replicate", unit)))
    return top(complete).unionByName(top(redo)).drop("_rn", "_h", "_N", "_digits")
