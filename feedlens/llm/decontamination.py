"""Finds passages of a benchmark in a corpus, with a few typing differences.

A passage that differs in at most ``e`` characters leaves one of ``e + 1`` pieces of the item untouched. So each
item is cut into that many pieces, one automaton finds all pieces in a text at once, and only around a
hit is the edit distance computed, by Myers' method with a bit for each character of the item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches

PIECE = 16
BLOCK_CHARS = 20_000_000
_PLAIN = T.FOLD.copy()
_PLAIN[9:14] = 32


def plain(text: str) -> str:
    """The text as it is compared: A-Z as a-z and every white space as a space, character for character."""
    return text.encode().translate(_PLAIN.tobytes()).decode()


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any part of ``text``, and where the first such part ends."""
    ones = (1 << len(item)) - 1
    top = 1 << len(item) - 1
    places: dict[str, int] = {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    plus, minus, score = ones, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        vertical = same | minus
        same |= ((same & plus) + plus ^ plus)
        up, down = minus | ~(same | plus) & ones, plus & same
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & ones, down << 1 & ones
        plus, minus = down | ~(vertical | up) & ones, up & vertical
        if score < best[0]:
            best = (score, end)
    return best


def _index(items: list[tuple[object, str]]) -> tuple[ahocorasick.Automaton, list[tuple[object, str, int]]]:
    """An automaton from pieces to (item, where the piece ends in it); items as (id, text, errors allowed)."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    kept = []
    for key, text in items:
        count = max(1, len(text) // PIECE)
        cuts = [len(text) * k // count for k in range(count + 1)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(text[a:b], []).append((len(kept), b))
        kept.append((key, text, count - 1))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton, kept


def _leaks(text: str, automaton: ahocorasick.Automaton, items: list[tuple[object, str, int]]) -> list[tuple[object, int, int, int]]:
    """The closest passage of each item that the text holds: (item, distance, start, end)."""
    found: dict[int, tuple[int, int, int]] = {}
    tried: set[tuple[int, int]] = set()
    for end, places in automaton.iter(text):
        for item, offset in places:
            _, wanted, errors = items[item]
            start = end + 1 - offset
            if found.get(item, (1,))[0] == 0 or (item, start) in tried:
                continue
            tried.add((item, start))
            if text.startswith(wanted, max(start, 0)) and start >= 0:
                found[item] = (0, start, start + len(wanted))
                continue
            begin = max(0, start - errors)
            window = text[begin:start + len(wanted) + errors]
            distance, stop = best_match(wanted, window)
            if distance <= errors and distance < found.get(item, (errors + 1,))[0]:
                back, length = best_match(wanted[::-1], window[:stop][::-1])
                found[item] = (distance, begin + stop - length, begin + stop)
    return [(items[k][0], *x) for k, x in found.items()]


def _search(batches: Iterable[pa.RecordBatch], items: list[tuple[object, str]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    automaton, kept = _index(items)
    for batch, data, offsets in T.chunks(batches) if kept else ():
        folded = _PLAIN[data].tobytes()
        rows = [(row, *leak) for row in range(batch.num_rows)
                for leak in _leaks(folded[offsets[row]:offsets[row + 1]].decode(), automaton, kept)]
        keys = batch.column("key").take(pa.array([r[0] for r in rows], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [keys, *[pa.array([r[k] for r in rows], schema.field(k).type) for k in range(1, 5)]], schema.names)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return (key, item_id, distance, start, end): for each row of ``docs`` (key, text) and each item of ``benchmark``
    (item_id, text) that it holds, the closest passage.

    An item of ``n`` characters may differ in ``n // 16 - 1`` of them, a shorter one not at all; case and the kind of white
    space don't count. Null and empty texts and items match nothing. Equal items and repeated rows are each
    reported. Items are sent to the tasks in blocks of about ``BLOCK_CHARS`` characters, one pass over ``docs`` each."""
    spark = docs.sparkSession
    items = benchmark.where("length(trim(text)) > 0").select("item_id", "text").distinct()
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    texts = docs.where("text is not null").select(F.col(key).alias("key"), "text")
    kinds = [docs.schema[key].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    passes = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r["item_id"], plain(r["text"]).strip()) for r in rows])
        schema = items.select(F.lit(0).cast("long").alias("key"), "item_id", *[F.lit(0).cast("long").alias(c) for c in ("distance", "start", "end")]).limit(0).toArrow().schema
        passes.append(map_batches(texts, lambda batches, shared=shared, schema=schema: _search(batches, shared.value, schema),
                                  f"key {kinds[0]}, item_id {kinds[1]}, distance long, start long, end long"))
    return reduce(DataFrame.union, passes).withColumnRenamed("key", key)
