"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of machine words holds a Bloom filter for every language: bit ``l`` of a slot belongs to
language ``l``, and a slot has as many words as the languages need. The AND of an n-gram's slots is the set of all languages that contain it. A text's
language is the one that contains most of its n-grams, after the filter's false positives are taken
off each count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches

GRAMS = (3, 4)
HASHES = 2
UNKNOWN = "und"


class LanguageFilter(NamedTuple):
    """``slots``: a row for each 64 languages, with their bits for each slot; ``languages``: their names, the most
    frequent first; ``false_rate``: share of foreign n-grams that each filter lets through."""

    slots: np.ndarray
    languages: list[str]
    false_rate: np.ndarray


def _letters() -> np.ndarray:
    table = T.FOLD.copy()
    table[:65] = table[91:97] = table[123:128] = 32
    return table


_LETTERS = _letters()


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: every n-gram within one text as a 64-bit hash, whether it counts (it
    isn't blank), and where each text begins. ASCII characters other than letters are blanks, and there is one
    before and after each text, so that the shortest texts have n-grams too."""
    plain = np.insert(_LETTERS[data], offsets, 32).astype(np.uint64)
    offsets = offsets + np.arange(len(offsets))
    for size in GRAMS:
        length = max(0, len(plain) - size + 1)
        packed = np.full(length, size, np.uint64)
        for k in range(size):
            packed = packed << np.uint64(8) | plain[k:k + length]
        inside = packed & np.uint64((1 << 16) - 1) != np.uint64(0x2020)
        for k in range(1, size - 1):
            across = offsets[1:-1] - k
            inside[across[(across >= 0) & (across < length)]] = False
        yield T.mix(packed), inside, np.minimum(offsets, length)


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in T.chunks(batches):
        lang = np.asarray(batch.column("lang").to_numpy(zero_copy_only=False))
        for hashes, inside, starts in _grams(data, offsets):
            owner = np.repeat(np.arange(len(lang)), np.diff(starts))
            for l in np.unique(lang):
                gram, count = np.unique(hashes[:len(owner)][inside[:len(owner)] & (lang[owner] == l)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(gram), l)), pa.array(T.signed(gram)), pa.array(count)], ["lang", "gram", "n"])


def train_language_filter(labelled: DataFrame, docs_per_language: int = 4000, slots: int = 1 << 20,
                          least_count: int = 3, least_share: float = 0.2, key: str = "doc_id") -> LanguageFilter:
    """Fit the filters to ``labelled`` (key, text, lang); rows without text or language are ignored.

    At most about ``docs_per_language`` texts of each language are read, chosen by a hash of key and
    text, so a language is learned even if all its texts are equal. A language contains an n-gram that it shows ``least_count`` times and at no less than
    ``least_share`` of the rate of the language that uses it most."""
    labelled = labelled.where("text is not null and lang is not null").select(key, "text", "lang")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    names = [r["lang"] for r in sizes]
    if not names:
        return LanguageFilter(np.zeros((1, slots), np.uint8), [], np.zeros(0))
    place = F.create_map(*[F.lit(x) for k, name in enumerate(names) for x in (name, k)])
    every = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], -(-r["count"] // docs_per_language))])
    chosen = (labelled.where(F.pmod(F.xxhash64(key, "text"), every[F.col("lang")]) == 0)
              .select("text", place[F.col("lang")].cast("int").alias("lang")))
    counts = (map_batches(chosen, _count_grams, "lang int, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter(np.zeros((-(-len(names) // 64), slots), np.uint64), names, np.zeros(len(names)))
    total = F.create_map(*[F.lit(x) for l, n in totals.items() for x in (l, float(n))])
    rated = (counts.where(F.col("n") >= least_count).withColumn("rate", F.col("n") / total[F.col("lang")])
             .groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("lang", "rate")).alias("by")))
    held = F.filter("by", lambda x: x["rate"] >= least_share * F.col("top"))
    table = (rated.select("gram", F.explode(held["lang"]).alias("lang"))
             .select(F.explode(_slot_columns(F.col("gram"), slots)).alias("slot"), F.expr("int(lang div 64)").alias("word"),
                     F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lang") % 64).alias("mask"))
             .groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toArrow())
    bits = np.zeros((-(-len(names) // 64), slots), np.uint64)
    bits[table["word"].to_numpy(), table["slot"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(t).itemsize * 8 >= min(64, len(names)))
    fill = np.array([np.mean(bits[l // 64] >> np.uint64(l % 64) & np.uint64(1)) for l in range(len(names))])
    return LanguageFilter(bits.astype(kind), names, fill ** HASHES)


def _slot_columns(gram: Column, slots: int) -> Column:
    """The slots of an n-gram: the low bits of its hash, 24 bits further on for each filter hash."""
    return F.array(*[F.shiftrightunsigned(gram, 24 * k).bitwiseAND(slots - 1) for k in range(HASHES)])


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageFilter, kept: list[str]) -> Iterator[pa.RecordBatch]:
    last = np.uint64(model.slots.shape[1] - 1)
    names = pa.array([*model.languages, UNKNOWN])
    for batch, data, offsets in T.chunks(batches):
        rows = batch.num_rows
        hits, seen = np.zeros((len(model.languages), rows)), np.zeros(rows)
        for hashes, inside, starts in _grams(data, offsets):
            seen += np.diff(np.concatenate([[0], np.cumsum(inside)])[starts])
            places = [hashes >> np.uint64(24 * k) & last for k in range(HASHES)]
            for word, slots in enumerate(model.slots):
                held = slots[places[0]]
                for place in places[1:]:
                    held &= slots[place]
                held[~inside] = 0
                for l in range(64 * word, min(64 * word + 64, len(model.languages))):
                    running = np.concatenate([[0], np.cumsum(held >> held.dtype.type(l % 64) & held.dtype.type(1), dtype=np.int64)])
                    hits[l] += np.diff(running[starts])
        found = np.clip((hits - seen * model.false_rate[:, None]) / (1 - model.false_rate[:, None]), 0, None)
        order = np.sort(np.vstack([np.zeros((2, rows)), found]), axis=0)
        best = found.argmax(axis=0) if len(found) else np.zeros(rows, int)
        lead = (order[-1] - order[-2]) / np.sqrt(seen + 1)
        letters = batch.column("has_letter").to_numpy(zero_copy_only=False) & (len(found) > 0)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in kept],
             names.take(pa.array(np.where(letters, best, len(names) - 1))),
             pa.array(np.where(letters, 1 / (1 + np.exp(-lead)), 0.0)),
             pa.array(np.where(letters, np.minimum(1, order[-1] / np.maximum(seen, 1)), 0.0))],
            [*kept, "lang_pred", "score", "coverage"])


def identify_language(docs: DataFrame, model: LanguageFilter, key: str = "doc_id", keep_text: bool = False) -> DataFrame:
    """Return (key, lang_pred, score, coverage) for every row of ``docs`` (key, text).

    ``score`` (0 to 1) is the logistic value of the winner's lead in standard deviations;
    ``coverage`` the share of the text's n-grams that the winner contains. A text that is null or
    has no letter is ``und`` with score 0; a tie goes to the more frequent language. Repeated rows
    are scored each, and other columns of ``docs`` are left out; with ``keep_text`` the text comes back after the key, a null one empty."""
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kind = rows.schema["id"].dataType.simpleString()
    kept = ["id", "text"] if keep_text else ["id"]
    return map_batches(rows, lambda batches: _predict(batches, shared.value, kept),
                       f"id {kind}, {'text string, ' if keep_text else ''}lang_pred string, score double, coverage double").withColumnRenamed("id", key)
