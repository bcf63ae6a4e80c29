"""Ranked search: the best documents for each query, by the weights of the terms that both have.

The documents are reduced to the terms of the queries once. From them come, over all documents, the greatest impact that each
term has on a score, and for pairs of terms the greatest sum of both in one document that has them. The terms of a query are then
taken from the rarest on. As soon as the bounds of the others, added up pair by pair, are below the score of the worst
document that is still listed, only documents that have one of the terms taken can get on the list, and only those are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches, stored

QUERY_TERMS = 1_000_000
BLOCK_POSTINGS = 2_000_000
_TERM_BYTE = np.zeros(256, bool)
_TERM_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term (a run of letters, digits and characters beyond ASCII), and how many each text has."""
    plain = np.where(_TERM_BYTE[data], data, np.uint8(32))
    begin, end = T.word_bounds(plain, offsets)
    return T.span_hashes(plain, begin, end), np.diff(np.searchsorted(begin, offsets))


class Queries(NamedTuple):
    """``terms``: hashes of all terms, sorted; ``starts``: where each query begins in ``own``, its distinct terms as places in
    ``terms``, and ``repeats``, how often it has each."""

    terms: np.ndarray
    starts: np.ndarray
    own: np.ndarray
    repeats: np.ndarray


def read_queries(texts: list[str]) -> Queries:
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    hashes, sizes = _terms(data, offsets)
    terms, place = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), sizes)
    pairs, repeats = np.unique(owner * max(1, len(terms)) + place, return_counts=True)
    owner, own = np.divmod(pairs, max(1, len(terms)))
    return Queries(terms, np.searchsorted(owner, np.arange(len(texts) + 1)), own, repeats)


def _postings(batches: Iterable[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each text its number of terms, and those in ``terms`` with how often it has them."""
    for batch, data, offsets in T.chunks(batches):
        hashes, sizes = _terms(data, offsets)
        doc = np.repeat(np.arange(batch.num_rows), sizes)
        place = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
        known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
        pairs, n = np.unique(doc[known] * max(1, len(terms)) + place[known], return_counts=True)
        doc, place = np.divmod(pairs, max(1, len(terms)))
        ends = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))], ["id", "size", "terms", "n"])


class Scoring(NamedTuple):
    """``weights`` of the terms; a term that a document of ``size`` terms has ``n`` times counts ``(10^9 n) div (1000 n + 12 m)``
    times its weight, where ``m = 75 + (25 size docs) div total``."""

    weights: np.ndarray
    docs: int
    total: int

    def impacts(self, size: np.ndarray, terms: np.ndarray, n: np.ndarray) -> np.ndarray:
        m = 75 + 25 * size * self.docs // max(1, self.total)
        return self.weights[terms] * (1_000_000_000 * n // (1000 * n + 12 * m))


class Block(NamedTuple):
    """Postings of some documents: ``doc``, ``terms`` and ``impacts`` by document, and ``by_term``, their order by term."""

    ids: pa.Array
    doc: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    by_term: np.ndarray
    first: np.ndarray

    def of_term(self, term: int) -> np.ndarray:
        """The places of all postings of a term."""
        return self.by_term[self.first[term]:self.first[term + 1]]


def _blocks(batches: Iterable[pa.RecordBatch], scoring: Scoring) -> Iterator[Block]:
    """Documents in blocks of about ``BLOCK_POSTINGS`` postings."""
    for batch in batches:
        counts = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(counts, counts[start] + BLOCK_POSTINGS, side="right")) - 1)
            part = batch.slice(start, stop - start)
            start = stop
            lengths = part.column("terms").value_lengths().to_numpy()
            doc = np.repeat(np.arange(part.num_rows), lengths)
            terms, n = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "n"))
            order = np.argsort(terms, kind="stable")
            impacts = scoring.impacts(part.column("size").to_numpy()[doc], terms, n)
            yield Block(part.column("id"), doc, terms, impacts, order, np.searchsorted(terms[order], np.arange(len(scoring.weights) + 1)))


def _impacts(batches: Iterable[pa.RecordBatch], scoring: Scoring, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The greatest impact of each term (as a pair with itself), and for each of ``pairs`` that of both in one document."""
    alone, both = np.zeros(len(scoring.weights), np.int64), np.zeros(len(pairs), np.int64)
    for block in _blocks(batches, scoring):
        np.maximum.at(alone, block.terms, block.impacts)
        other = np.zeros(len(block.ids), np.int64)
        last = -1
        for k, (a, b) in enumerate(pairs):
            if a != last:
                other[:] = 0
                of = block.of_term(a)
                other[block.doc[of]] = block.impacts[of]
                last = a
            of = block.of_term(b)
            beside = other[block.doc[of]]
            both[k] = max(both[k], np.max(np.where(beside > 0, beside + block.impacts[of], 0), initial=0))
    some, pair = np.flatnonzero(alone), np.flatnonzero(both)
    a, b = np.concatenate([some, pairs[pair, 0]]), np.concatenate([some, pairs[pair, 1]])
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (a, b, np.concatenate([alone[some], both[pair]]))], ["a", "b", "impact"])


def _pairs(own: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A query's terms from the most frequent on, two by two; each pair with the smaller term first."""
    order = own[np.lexsort((own, weights[own]))]
    return np.sort(order[:len(order) // 2 * 2].reshape(-1, 2), axis=1)


class Plan(NamedTuple):
    """For one query its terms from the most frequent on, their repeats, and ``bounds``: what the first 0, 1, 2... of them add to a
    score at most."""

    terms: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray


def plan_query(own: np.ndarray, repeats: np.ndarray, weights: np.ndarray, alone: np.ndarray, both: dict[tuple[int, int], int]) -> Plan:
    order = np.lexsort((own, weights[own]))
    terms, repeats = own[order], repeats[order]
    top = alone[terms] * repeats
    bounds = np.concatenate([[0], np.cumsum(top)])
    for k in range(0, len(terms) - 1, 2):
        # both in one document: the joint impact for as many repeats as both have, and the rest of one of them alone
        a, b = terms[k], terms[k + 1]
        common = min(repeats[k], repeats[k + 1])
        joint = common * both.get((min(a, b), max(a, b)), 0) + (repeats[k] - common) * alone[a] + (repeats[k + 1] - common) * alone[b]
        bounds[k + 1] = bounds[k] + top[k]
        bounds[k + 2] = bounds[k] + min(top[k] + top[k + 1], max(top[k], top[k + 1], joint))
    if len(terms) % 2:
        bounds[-1] = bounds[-2] + top[-1]
    return Plan(terms, repeats, bounds)


def _best(ids: pa.Array, scores: np.ndarray, top: int) -> tuple[pa.Array, np.ndarray]:
    """The ``top`` highest scores, equal ones by id."""
    if len(scores) > top:
        worst = np.partition(scores, len(scores) - top)[len(scores) - top]
        some = np.flatnonzero(scores >= worst)
        ids, scores = ids.take(pa.array(some)), scores[some]
    order = pa.table({"score": scores, "id": ids}).sort_by([("score", "descending"), ("id", "ascending")]).slice(0, top)
    return order["id"].combine_chunks(), order["score"].to_numpy()


def _search(batches: Iterable[pa.RecordBatch], scoring: Scoring, plans: list[Plan], names: list[int], top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query."""
    best: list[tuple[pa.Array, np.ndarray] | None] = [None] * len(plans)
    for block in _blocks(batches, scoring):
        repeats = np.zeros(len(scoring.weights), np.int64)
        begin = np.searchsorted(block.doc, np.arange(len(block.ids) + 1))
        for q, plan in enumerate(plans):
            listed = best[q]
            worst = int(listed[1][-1]) if listed is not None and len(listed[1]) == top else 1
            # terms whose bounds stay below the worst score can't list a document by themselves
            idle = int(np.searchsorted(plan.bounds, worst)) - 1
            taken = [block.of_term(t) for t in plan.terms[idle:]]
            places = np.concatenate(taken) if taken else np.zeros(0, np.int64)
            gain = np.repeat(plan.repeats[idle:], [len(x) for x in taken])
            partial = np.bincount(block.doc[places], block.impacts[places] * gain, len(block.ids))
            found = np.flatnonzero((partial > 0) & (partial + plan.bounds[idle] >= worst))
            if not len(found):
                continue
            if idle:
                repeats[plan.terms[:idle]] = plan.repeats[:idle]
                width = begin[found + 1] - begin[found]
                own = np.arange(width.sum()) + np.repeat(begin[found] - np.cumsum(width) + width, width)
                rest = np.bincount(np.repeat(np.arange(len(found)), width), block.impacts[own] * repeats[block.terms[own]], len(found))
                repeats[plan.terms[:idle]] = 0
                scores = (partial[found] + rest).astype(np.int64)
            else:
                scores = partial[found].astype(np.int64)
            keep = scores >= worst
            ids, scores = block.ids.take(pa.array(found[keep])), scores[keep]
            if listed is not None:
                ids, scores = pa.concat_arrays([listed[0], ids]), np.concatenate([listed[1], scores])
            best[q] = _best(ids, scores, top)
    for name, listed in zip(names, best):
        if listed is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(listed[1]), name)), listed[0], pa.array(listed[1])], ["query", "id", "score"])


def _search_block(texts: DataFrame, rows: list, top: int, kind: str) -> DataFrame:
    """(query, id, score): the best documents of each task for the queries in ``rows``."""
    spark = texts.sparkSession
    queries = read_queries([r["text"] for r in rows])
    shared = spark.sparkContext.broadcast(queries.terms)
    postings = stored(map_batches(texts, lambda batches: _postings(batches, shared.value),
                                  f"id {kind}, size long, terms array<int>, n array<int>").where("size > 0"), "postings")
    sums = postings.agg(F.count("*").alias("docs"), F.sum("size").alias("total")).first()
    held = np.zeros(len(queries.terms), np.int64)
    counts = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held[counts["term"].to_numpy()] = counts["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * sums["docs"] + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    scoring = Scoring(weights, sums["docs"], sums["total"] or 0)

    spans = list(zip(queries.starts, queries.starts[1:]))
    pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *[_pairs(queries.own[a:b], weights) for a, b in spans]]), axis=0)
    shared_scoring = spark.sparkContext.broadcast((scoring, pairs))
    table = (map_batches(postings, lambda batches: _impacts(batches, *shared_scoring.value), "a long, b long, impact long")
             .groupBy("a", "b").agg(F.max("impact").alias("impact")).toArrow().to_pydict())
    both = dict(zip(zip(table["a"], table["b"]), table["impact"]))
    alone = np.array([both.get((t, t), 0) for t in range(len(weights))], np.int64)
    plans = [plan_query(queries.own[a:b], queries.repeats[a:b], weights, alone, both) for a, b in spans]
    shared_plans = spark.sparkContext.broadcast((scoring, plans, [r["query"] for r in rows]))
    return map_batches(postings.where("id is not null"), lambda batches: _search(batches, *shared_plans.value, top), f"query long, id {kind}, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 20, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Return (item, rank, key, score): for each row of ``queries`` (item, text) the ``top`` highest-scoring rows of ``docs`` (key, text)
    with a score above 0, equal scores by key.

    A term's weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` for ``df`` of ``N`` documents that have a term at all; ``Scoring`` tells how often it counts. A
    term counts as often as the query has it. Only A-Z are lower-cased. Null texts have no terms. Rows of ``docs`` that repeat a key are ranked each; one without a
    key counts in the statistics but is never listed. Equal queries count once; those that share an item but not the text are ranked each.

    Queries are sent to the tasks in blocks of about ``QUERY_TERMS`` characters, with one pass over ``docs`` for each."""
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    asked = stored(queries.where("text is not null").select(F.col(item).alias("item"), "text").distinct()
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_TERMS))
    parts = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).orderBy("query").select("query", "text").collect()
        if rows:
            parts.append(_search_block(texts, rows, top, kind))
    if not parts:
        return docs.sparkSession.createDataFrame([], f"{item} {queries.schema[item].dataType.simpleString()}, rank int, {key} {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("query", "item"), "query").select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
