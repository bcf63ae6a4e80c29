"""Mixes the sources of a corpus to given numbers of words, by entropy balancing.

Of all ways to reach the targets, the mix takes the one that changes the documents' rates least, in relative entropy. Its dual has
one multiplier for each source: a document of ``n`` words has the rate ``exp(multiplier * n)``, at most ``most``. Newton's method
finds the multipliers, with one pass over the lengths of all documents for each step. The rates are then rounded to whole copies,
such that every source has its target to the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches, stored
from feedlens.operators.selection import value_at_rank

TOLERANCE, STEPS = 1e-6, 100


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in T.chunks(batches):
        size = np.diff(np.searchsorted(T.word_bounds(data, offsets)[0], offsets))
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "source", "place")] + [pa.array(size)], ["id", "source", "place", "size"])


def measure(docs: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The table that the other functions take: ``id, source, size`` (words) and ``place``, a hash of id and text, for every row of
    ``docs`` (key, source, text), stored. A null text has no words. Sources are texts with an ``=`` before them, so that a missing
    one, the empty text, is a source like any other."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
                       F.xxhash64(key, "text").alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return stored(map_batches(rows, _sizes, f"id {kind}, source string, place long, size long"), "document_sizes")


def share_by_weight(measured: DataFrame, weights: Sequence[float], share: float, most: float = 2.0) -> DataFrame:
    """Targets (source, source_size, target) that add up to ``share`` of all words.

    Sources in the order of their names, a missing one last, have the ``weights`` in turn. No target exceeds ``most`` times the words
    of its source; what is beyond goes to the others by weight. If all are at that limit, they add up to less than ``share``."""
    sizes = (measured.groupBy("source").agg(F.sum("size").alias("source_size"))
             .orderBy(F.col("source") == "", "source").withColumn("row", F.monotonically_increasing_id()))
    # number the sorted sources: their place within a task, after all sources of the tasks before
    sizes = stored(sizes.select("source", "source_size", F.expr("row >> 33").alias("task"), F.expr("row & ((1L << 33) - 1)").alias("row")), "source_sizes")
    tasks = sizes.groupBy("task").count().collect()
    before, total = {}, 0
    for task, count in sorted((r["task"], r["count"]) for r in tasks):
        before[task] = total
        total += count
    if not total:
        return sizes.select("source", "source_size", F.lit(0.0).alias("target"))
    first = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("task")]
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(first + F.col("row"), F.lit(len(weights))).cast("int")]
    rows = sizes.select("source", "source_size", weight.alias("weight"))
    words = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, capped = 0.0, -1
    while True:  # each turn caps more sources, or is the last
        at_limit = F.col("weight") * per_weight >= most * F.col("source_size")
        row = rows.agg(F.count_if(at_limit).alias("n"), F.sum(F.when(at_limit, F.col("source_size")).otherwise(0)).alias("size"),
                       F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if row["n"] == capped or not row["weight"]:
            break
        capped, per_weight = row["n"], (words - most * row["size"]) / row["weight"]
    return rows.select("source", "source_size", F.least(F.col("weight") * per_weight, most * F.col("source_size")).alias("target"))


def _multipliers(lengths: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """(source, multiplier): Newton's method on the logarithm of each source's words, kept between bounds that close in on the solution.

    ``lengths`` (source, size, docs) counts documents of equal length, which have equal rates."""
    wanted, total = F.col("target"), F.col("source_size")
    state = stored(targets.where("source_size > 0 and target > 0").select(
        "source", "target",
        F.when(wanted < total, F.log(wanted / total)).otherwise(0.0).alias("low"), F.when(wanted > total, F.lit(math.log(most))).otherwise(0.0).alias("high"),
        F.when(wanted >= most * total, F.lit(math.log(most))).otherwise(0.0).alias("multiplier")), "multipliers")
    rate = F.least(F.lit(most), F.exp(F.col("multiplier") * F.col("size")))
    words = F.col("size") * F.col("docs") * rate
    # sums of decimals don't depend on their order, so reruns agree
    exact = lambda x: F.sum(x.cast("decimal(28,6)")).cast("double")
    for _ in range(STEPS):
        sums = lengths.join(state, "source").groupBy(*state.columns).agg(
            exact(words).alias("words"), exact(F.when(rate < most, words * F.col("size")).otherwise(0.0)).alias("slope"))
        less = F.col("words") < wanted
        low, high = F.when(less, F.col("multiplier")).otherwise(F.col("low")), F.when(less, F.col("high")).otherwise(F.col("multiplier"))
        newton = F.col("multiplier") + F.try_divide(F.log(wanted / F.col("words")) * F.col("words"), F.col("slope"))
        done = F.abs(F.col("words") / wanted - 1) < TOLERANCE
        state = stored(sums.select("source", "target", low.alias("low"), high.alias("high"), F.when(done, F.col("multiplier")).when(
            (newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("multiplier"), done.alias("done")), "multipliers")
        if not state.where("not done").limit(1).count():
            break
        state = state.drop("done")
    return state.select("source", "multiplier")


def mix_sources(measured: DataFrame, targets: DataFrame, key: str = "doc_id", most: float = 2.0) -> DataFrame:
    """Return (key, size, source_size, target, rate, copies, taken) for every row of ``measured``.

    ``targets`` (source, source_size, target) has at most ``most`` (2 or less) times the words of each source; a source without a target, or
    with one of 0, isn't taken. ``copies`` counts whole copies and ``taken`` their words, with the part of one more copy for the one document of each source at
    which the target is reached. Documents that are equal in id and text share that part. The choice follows from ids and
    texts alone, so reruns agree. A document without words has a rate of 1 and gives no words."""
    lengths = stored(measured.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("docs")), "document_lengths")
    rate = F.least(F.lit(most), F.coalesce(F.exp(F.col("multiplier") * F.col("size")), F.lit(0.0)))
    sure = F.when(F.col("rate") >= 1, 1).otherwise(0)
    # a copy is certain from a rate of 1 on; the rest of the rate decides who is first to get another one
    draw = F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53))
    rated = stored(measured.join(targets, "source", "left").join(_multipliers(lengths, targets, most), "source", "left")
                   .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(1.0)).withColumn("sure", sure)
                   .select("id", "source", "size", "source_size", "target", "rate", "sure", (draw - (F.col("rate") - F.col("sure"))).alias("value")), "document_rates")
    open_words = (rated.where("target > 0").groupBy("source", "target").agg(F.sum(F.col("size") * F.col("sure")).alias("sure"))
                  .select("source", (F.round("target").cast("long") - F.col("sure")).alias("rank")).where("rank > 0"))
    last = value_at_rank(rated.where("size > 0").select("source", "value", F.col("size").alias("weight")), ["source"], open_words).select(
        "source", F.col("value").alias("last"), (F.col("rank") - F.col("below")).alias("missing"), "tied")
    more = F.when(F.col("value") < F.col("last"), F.col("size")).when(
        F.col("value") == F.col("last"), F.expr("size * missing div tied")).otherwise(0)
    taken = (F.col("size") * F.col("sure") + more).cast("long")
    copies = F.when(F.col("size") > 0, F.expr("taken div size")).otherwise(F.col("sure")).cast("int")
    return rated.join(last, "source", "left").withColumn("taken", taken).select(
        F.col("id").alias(key), "size", "source_size", "target", "rate", copies.alias("copies"), "taken")
