"""Finds passages that repeat themselves: three or more times the same words in a row.

A word and an earlier occurrence of it lie on a diagonal, their lag. Going through the words in order, each adds one to the
match length of its lag; where a lag's matches end, the stretch is a run if it is long enough. Only the latest
earlier occurrence counts, after the same ``k`` words, for ``k`` = 1, 2, 4 and so on, and only with a lag of ``k / 2`` to
``k``. Within a run of period ``q`` that occurrence is exactly ``q`` words back for one ``k``, so no run is missed or found
with a multiple of its period, and a text of one repeated word takes no more steps than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches

LEAST_WORDS, LEAST_PERIODS = 24, 3
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``words`` (hashes), of which each belongs to the text ``doc``."""
    size = len(words)
    found = [np.zeros((3, 0), np.int64)]
    context = T.mix(words + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    place, k = np.arange(size), 1
    while len(place):
        # the latest earlier end of the same k words, for every end of k words that occur again
        order = np.argsort(context[place], kind="stable")
        ends = place[order]
        same = context[ends[1:]] == context[ends[:-1]]
        later, lag = ends[1:][same], (ends[1:] - ends[:-1])[same]
        near = (2 * lag > k) & (lag <= k)
        later, lag = later[near], lag[near]
        by_place = np.argsort(later)
        later, lag = later[by_place], lag[by_place]
        # neighbours with one lag are a stretch of matches on its diagonal
        first = np.flatnonzero(np.concatenate([[True], (np.diff(later) != 1) | (np.diff(lag) != 0)])[:len(later)])
        matches = np.diff(np.append(first, len(later))) + k - 1
        period = lag[first]
        enough = matches + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([later[first] - k + 1 - period, matches + period, period])[:, enough])
        # contexts twice as long: both halves have to occur again, in the same text
        repeated = np.zeros(size, bool)
        repeated[ends[1:][same]] = repeated[ends[:-1][same]] = True
        place = np.flatnonzero(repeated)
        place = place[place >= k]
        place = place[repeated[place - k] & (doc[place - k] == doc[place])]
        longer = T.mix(context[place] * np.uint64(3) + context[place - k])
        context = np.zeros(size, np.uint64)
        context[place] = longer
        k *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _without(data: np.ndarray, begin: np.ndarray, end: np.ndarray, per_doc: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    doc = np.repeat(np.arange(len(per_doc)), per_doc)[keep]
    begin, width = begin[keep], (end - begin)[keep]
    joined = np.concatenate([doc[1:] == doc[:-1], [False]])[:len(doc)]
    width = width + joined
    ends = np.cumsum(width)
    source = np.arange(width.sum()) + np.repeat(begin - ends + width, width)
    out = np.append(data, np.uint8(32))[source]
    out[ends[joined] - 1] = 32
    offsets = np.concatenate([[0], ends])[np.searchsorted(doc, np.arange(len(per_doc) + 1))]
    return pa.LargeStringArray.from_buffers(len(per_doc), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in T.chunks(batches):
        begin, end = T.word_bounds(data, offsets)
        first = np.searchsorted(begin, offsets)
        per_doc = np.diff(first)
        doc = np.repeat(np.arange(batch.num_rows), per_doc)
        start, length, period = find_runs(T.span_hashes(data, begin, end, T.EXACT_BYTES), doc)
        repeats = np.zeros(len(begin) + 1, np.int64)
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, start + length, -1)
        runs = pa.StructArray.from_arrays([pa.array(start - first[doc[start]]), pa.array(length), pa.array(period)], fields=list(_RUN))
        ends = pa.array(np.searchsorted(start, first).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(per_doc), pa.ListArray.from_arrays(ends, runs),
             _without(data, begin, end, per_doc, np.cumsum(repeats)[:-1] == 0).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return (key, n_words, runs, collapsed) for every row of ``docs`` (key, text).

    A run is a stretch of words, of 24 or more, that repeats its first ``period`` words, the fewest possible, over three periods or
    more, and that can't be extended; ``start`` counts words from 0. Words are compared exactly, also in case. ``collapsed`` is the text with
    every run cut to its first period and one space between words. A null or empty text has no runs and collapses to an empty
    one. Repeated rows each have their runs, and other columns of ``docs`` are left out."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return map_batches(rows, _runs, f"id {kind}, n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                                    "collapsed string").withColumnRenamed("id", key)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, the first one of equals; null if there is none."""
    ranked = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return F.when(ranked.isNotNull(), ranked)


def run_list(runs: Column) -> Column:
    """A line ``start,length,period`` for each run."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
