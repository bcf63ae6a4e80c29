"""Similarity join of documents on the Jaccard similarity of their word shingles, complete and exact.

1. Documents with the same set of shingles are one node from here on. Nodes that share a few of their
   smallest hashes are put together in groups of similar documents.
2. A token-group matrix holds, for each group, the union of its members' first shingles, in an order that is the
   same for all. Two similar sets share a known part of them, so groups whose unions share less can't hold
   a link between them. The other groups are joined.
3. Each joined group is opened: within it the same bound, now on whole sets and small groups, decides which sets
   are compared. Sets already connected aren't compared again.

No step lists the pairs of a group of similar documents: a component is told by links to one of its nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.components import connected_components
from feedlens.llm.storage import map_batches, stored

SHINGLE = 5
PERCENT = 75
BINS, BANDS = 32, 8
ORDER_SLOTS, ORDER_PARTS = 1 << 24, 1 << 12
BROADCAST_ROWS = 1_000_000
FLUSH = 1 << 22
BLOCK_SHINGLES = 2_000_000
TOKEN_GROUP = 16
WIDE, ENOUGH = 1024, 1 << 32


def _sets(data: np.ndarray, offsets: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, text by text, and where each text begins. With ``common``, a rank by
    24 bits of a shingle, those of a higher rank come later."""
    hashes, doc = T.shingles(T.words(data, offsets), SHINGLE)
    rank = () if common is None else (common[hashes >> np.uint64(20) & np.uint64(len(common) - 1)],)
    order = np.lexsort((hashes, *rank, doc))
    hashes, doc = hashes[order], doc[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[first], np.searchsorted(doc[first], np.arange(len(offsets)))


def _nodes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(T.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return T.mix(np.diff(sums[starts]) + np.diff(starts).astype(np.uint64))


def _bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set, hashes of its smallest shingles in each part of the range of hashes; 0 if it has none there."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    cell = owner * BINS + (hashes >> np.uint64(64 - 5)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    least = np.zeros((len(starts) - 1) * BINS, np.uint64)
    least[cell[first]] = hashes[first]
    parts = least.reshape(-1, BANDS, BINS // BANDS)
    bands = np.zeros(parts.shape[:2], np.uint64)
    for k in range(parts.shape[2]):
        bands = T.mix(bands + parts[:, :, k] + np.uint64(1))
    return np.where(parts.any(axis=2), bands + np.arange(BANDS, dtype=np.uint64), np.uint64(0))


def _document_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in T.chunks(batches):
        hashes, starts = _sets(data, offsets)
        ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), pa.array(T.signed(_nodes(hashes, starts))), pa.array(np.diff(starts)),
             pa.ListArray.from_arrays(ends, pa.array(T.signed(_bands(hashes, starts)).ravel()))], ["id", "digest", "node", "n_shingles", "bands"])


def _count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each shingle, as one pair of packed arrays for each part of the slots."""
    kept: list[np.ndarray] = []
    size = 0
    for _, data, offsets in T.chunks(batches):
        kept.append(_sets(data, offsets)[0])
        size += len(kept[-1])
        if size > FLUSH:
            yield _packed_counts(np.concatenate(kept))
            kept, size = [], 0
    if size:
        yield _packed_counts(np.concatenate(kept))


def _packed_counts(hashes: np.ndarray) -> pa.RecordBatch:
    """44 bits tell shingles apart: 12 are the part, 12 the slot in it."""
    found, n = np.unique(hashes & np.uint64((1 << 44) - 1), return_counts=True)
    part, value, n = (found >> np.uint64(32)).astype(np.int64), found.astype(np.uint32), n.astype(np.uint32)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    spans = list(zip(cuts, cuts[1:]))
    return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array([value[a:b].tobytes() for a, b in spans], pa.binary()),
                                       pa.array([n[a:b].tobytes() for a, b in spans], pa.binary())], ["part", "shingles", "n"])


def _slot_ranks(counts: pa.Table) -> pa.Table:
    """The ranks of one part of the slots: that of the most frequent shingle in each."""
    unpack = lambda name: np.frombuffer(b"".join(counts[name].to_pylist()), np.uint32)
    shingles, at = np.unique(unpack("shingles"), return_inverse=True)
    n = np.bincount(at, weights=unpack("n"))
    ranks = np.zeros(ORDER_SLOTS // ORDER_PARTS, np.uint8)
    often = n >= 4
    np.maximum.at(ranks, shingles[often] >> np.uint32(20), np.log2(n[often]).astype(np.uint8))
    return pa.table({"part": counts["part"][:1], "ranks": pa.array([ranks.tobytes()], pa.binary())})


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Rank of each slot of shingles: 0, or more the more texts have one of them. It always takes ``ORDER_SLOTS`` bytes.

    It only sets the order of shingles: any order gives the same links, this one fewer candidates. All texts are
    counted, as a passage that a sample shows too seldom would make a pair of every two texts that hold it."""
    counts = map_batches(texts.select("text"), _count_shingles, "part long, shingles binary, n binary")
    found = counts.groupBy("part").applyInArrow(_slot_ranks, "part long, ranks binary").toArrow()
    ranks = np.zeros((ORDER_PARTS, ORDER_SLOTS // ORDER_PARTS), np.uint8)
    for part, row in zip(found["part"].to_pylist(), found["ranks"].to_pylist()):
        ranks[part] = np.frombuffer(row, np.uint8)
    return ranks.ravel()


def _stars(tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of token and node, by token, and the smallest node that has the same token."""
    order = np.lexsort((nodes, tokens))
    tokens, nodes = tokens[order], nodes[order]
    keep = np.ones(len(tokens), bool)
    keep[1:] = (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])
    tokens, nodes = tokens[keep], nodes[keep]
    first = np.concatenate([[True], tokens[1:] != tokens[:-1]])[:len(tokens)]
    return tokens, nodes, nodes[np.flatnonzero(first)][np.cumsum(first) - 1]


def _first_shingles(batches: Iterable[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(token, node) for the first three eighths of the shingles of each text, under its group if it has one and else
    its own node. The texts of a group add a shingle once for many of them, so even a common one has few rows.

    The lowest bit of a token is 0 if it is early, among the first n / 7 + n / 8 of n shingles. Of two linked texts
    the smaller one lacks at most a seventh of its shingles in the other, and the larger one a quarter, so at least an
    eighth of the smaller one's shingles are early there and among the first three eighths of the other."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch, data, offsets in T.chunks(batches):
        hashes, starts = _sets(data, offsets, common)
        n = np.diff(starts)
        group = batch.column("group")
        node = np.where(group.is_valid().to_numpy(zero_copy_only=False), group.fill_null(0).to_numpy(), T.signed(_nodes(hashes, starts)))
        place = np.arange(len(hashes)) - np.repeat(starts[:-1], n)
        chosen = place < np.repeat(-(-3 * n // 8), n)
        late = (place >= np.repeat(n // 7 - (-n // 8), n)).astype(np.uint64)
        kept.append((T.signed((hashes & ~np.uint64(1) | late)[chosen]), np.repeat(node, n)[chosen]))
        size += int(chosen.sum())
        if size > FLUSH:
            yield _token_rows(kept)
            kept, size = [], 0
    if size:
        yield _token_rows(kept)


def _distinct_rows(tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each token and node, the early one if there are both."""
    order = np.lexsort((tokens, nodes, tokens >> 1))
    tokens, nodes = tokens[order], nodes[order]
    keep = np.ones(len(tokens), bool)
    keep[1:] = (tokens[1:] >> 1 != tokens[:-1] >> 1) | (nodes[1:] != nodes[:-1])
    return tokens[keep], nodes[keep]


def _token_rows(kept: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    tokens, nodes = _distinct_rows(*map(np.concatenate, zip(*kept)))
    return pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(nodes)], ["token", "node"])


def _shared_tokens(batches: Iterable[pa.RecordBatch], wide: int) -> Iterator[pa.RecordBatch]:
    """How many tokens of this task each two groups share, if early in one of them; a task has all rows of its tokens.

    A token that is early in more than ``wide`` groups gives no pairs: its groups are tied to one of them, as if they shared
    enough, and the comparison of whole sets decides. So the rows grow with the groups and not with their square."""
    parts = [(b.column("token").to_numpy(), b.column("node").to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    tokens, nodes = _distinct_rows(*map(np.concatenate, zip(*parts)))
    order = np.argsort(tokens, kind="stable")  # the early rows of a token come first
    tokens, nodes = tokens[order], nodes[order]
    begin = np.flatnonzero(np.concatenate([[True], tokens[1:] >> 1 != tokens[:-1] >> 1]))
    end = np.append(begin[1:], len(tokens))
    early = np.add.reduceat(1 - (tokens & 1), begin)

    tied = early > wide
    if tied.any():
        leader, other = np.repeat(nodes[begin[tied]], (end - begin)[tied] - 1), nodes[_runs(begin[tied] + 1, end[tied])]
        yield _pair_rows(leader, other, ENOUGH)
    # tokens of one passage are in the same groups: side by side, their pairs are counted together
    some = np.flatnonzero(~tied & (early > 0) & (end - begin > 1))
    some = some[np.argsort((end - begin)[some], kind="stable")]
    left = _runs(begin[some], begin[some] + early[some])
    until = np.repeat(end[some], early[some])
    total = np.cumsum(until - left - 1)
    at = 0
    while at < len(left):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + FLUSH, side="right")))
        a, b = left[at:stop], until[at:stop]
        yield _pair_rows(np.repeat(nodes[a], b - a - 1), nodes[_runs(a + 1, b)])
        at = stop


def _pair_rows(one: np.ndarray, other: np.ndarray, each: int = 1) -> pa.RecordBatch:
    """(a, b, shared) for each pair of nodes, the smaller one first; a pair counts ``each`` whenever it is listed."""
    a, b = np.minimum(one, other), np.maximum(one, other)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    keep = np.ones(len(a), bool)
    keep[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    first = np.flatnonzero(keep)
    return pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(np.diff(np.append(first, len(a))) * each)], ["a", "b", "shared"])


def _edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie all nodes of a token to one of them; a task has all rows of its tokens."""
    parts = [(b.column("token").to_numpy(), b.column("node").to_numpy()) for b in batches if b.num_rows]
    if parts:
        _, nodes, leaders = _stars(*map(np.concatenate, zip(*parts)))
        pairs = np.unique(np.stack([nodes, leaders])[:, nodes != leaders], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _runs(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers from each begin up to its end, one run after another."""
    width = end - begin
    return np.arange(width.sum()) + np.repeat(begin - np.cumsum(width) + width, width)


def link_sets(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set of a candidate group (``hashes`` from one of ``starts`` to the next), the first set of its component."""
    count, sizes = len(starts) - 1, np.diff(starts)
    _, tokens = np.unique(hashes, return_inverse=True)
    # sets with the same smallest shingles are likely similar: neighbours in this order share a token group
    lead = np.stack([np.minimum.reduceat(hashes, starts[:-1]), sizes.astype(np.uint64)])
    order = np.lexsort(lead[::-1])
    group = np.empty(count, np.int64)
    group[order] = np.arange(count) // TOKEN_GROUP
    groups = int(group.max()) + 1
    matrix = np.unique(tokens * groups + np.repeat(group, sizes))
    row = np.searchsorted(matrix, np.arange(tokens.max() + 2) * groups)
    column = matrix % groups
    component = np.arange(count)
    marked = np.zeros(len(row), bool)
    for q in range(count):
        own = tokens[starts[q]:starts[q + 1]]
        bound = np.bincount(column[_runs(row[own], row[own + 1])], minlength=groups)
        others = np.flatnonzero((100 * bound >= PERCENT * len(own))[group] & (component != component[q])
                                & (100 * sizes >= PERCENT * len(own)) & (100 * len(own) >= PERCENT * sizes))
        if not len(others):
            continue
        marked[own] = True
        shared = np.add.reduceat(marked[tokens[_runs(starts[others], starts[others + 1])]].astype(np.int64),
                                 np.cumsum(sizes[others]) - sizes[others])
        marked[own] = False
        linked = others[100 * shared >= PERCENT * (len(own) + sizes[others] - shared)]
        if len(linked):
            joined = np.unique(np.append(component[linked], component[q]))
            component[np.isin(component, joined)] = joined[0]
    return component


def _link_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each candidate group; the rows of a group follow each other."""
    kept: list[pa.RecordBatch] = []
    key = None

    def links() -> pa.RecordBatch:
        hashes, nodes, sizes = [], [], []
        for _, data, offsets in T.chunks(kept):
            found, starts = _sets(data, offsets)
            hashes.append(found)
            nodes.append(_nodes(found, starts))
            sizes.append(np.diff(starts))
        hashes, nodes, sizes = map(np.concatenate, (hashes, nodes, sizes))
        component = link_sets(hashes, np.concatenate([[0], np.cumsum(sizes)]))
        return pa.RecordBatch.from_arrays([pa.array(T.signed(nodes)), pa.array(T.signed(nodes[component]))], ["a", "b"])

    for batch in batches:
        keys = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if keys[a] != key and kept:
                yield links()
                kept = []
            key = keys[a]
            kept.append(batch.slice(a, b - a))
    if kept:
        yield links()


def _with_few(texts: DataFrame, few: DataFrame, how: str) -> DataFrame:
    """Join ``texts`` with ``few`` rows (id, digest, ...): sent to all tasks up to ``BROADCAST_ROWS`` of them, beyond that with a
    shuffle of both sides. An id can repeat with other texts, so a text is known by its id and digest."""
    few = stored(few, "few")
    return texts.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, ["id", "digest"], how)


def similar_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return (key, n_shingles, component_id) for every row of ``docs`` (key, text).

    Two texts are linked if their sets of 5-word shingles have a Jaccard similarity of 0.75 or more; a text of
    fewer words is one shingle. ``component_id`` is the smallest key that can be reached over links. A text without
    words, or null, links with nothing, nor does a row whose key is null; its component is its own key.
    Rows that repeat a key are each returned, with the component of their own text."""
    texts = docs.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    kind = docs.schema[key].dataType.simpleString()
    rows = stored(map_batches(texts, _document_nodes, f"id {kind}, digest long, node long, n_shingles long, bands array<long>"), "document_nodes")
    full = rows.where("n_shingles > 0 and id is not null")
    nodes = stored(full.groupBy("node").agg(F.min(F.struct("id", "digest")).alias("first"), F.max("n_shingles").alias("n_shingles"))
                   .select("node", "first.id", "first.digest", "n_shingles"), "nodes")

    # groups of similar documents
    bands = full.select(F.explode("bands").alias("token"), "node").where("token != 0")
    near = connected_components(map_batches(bands.distinct().repartition("token"), _edges, "a long, b long")).withColumnRenamed("component", "group")

    # the matrix of tokens by groups, and the groups that can have links between them
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(texts))
    tokens = map_batches(_with_few(texts.where("id is not null"), full.join(near, "node").select("id", "digest", "group").distinct(), "left").select("text", "group"),
                         lambda b: _first_shingles(b, common.value), "token long, node long")
    grouped = stored(nodes.join(near, "node", "left").withColumn("group", F.coalesce("group", "node")), "grouped_nodes")
    least = stored(grouped.groupBy("group").agg(F.min("n_shingles").alias("least")), "group_sizes")
    shared = stored(map_batches(tokens.repartition(F.shiftright("token", 1)), partial(_shared_tokens, wide=WIDE), "a long, b long, shared long")
                    .groupBy("a", "b").agg(F.sum("shared").alias("shared")), "shared_tokens")
    size = lambda c: least.select(F.col("group").alias(c), F.col("least").alias(f"least_{c}"))
    joined = connected_components(shared.join(size("a"), "a").join(size("b"), "b").where("8 * shared >= least(least_a, least_b)").select("a", "b"))

    # a group of more shingles than a task should hold is cut into blocks, and each pair of blocks is compared
    members = (grouped.join(joined.select(F.col("node").alias("group"), "component"), "group", "left")
               .select("id", "digest", "n_shingles", F.coalesce("component", "group").alias("group")))
    blocks = (members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("n"))
              .where("n > 1"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    part = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "group", F.least(own, other), F.greatest(own, other))))
    compared = (_with_few(texts, members.join(blocks, "group").select("id", "digest", part.alias("part")), "inner")
                .select("part", "text").repartition("part").sortWithinPartitions("part"))
    links = map_batches(compared, _link_groups, "a long, b long")

    found = connected_components(links).join(nodes, "node")
    lowest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = stored(nodes.select("node", "id").join(found.select("node", "component").join(lowest, "component"), "node", "left")
                     .select("node", F.coalesce("component_id", "id").alias("component_id")), "node_components")
    linked = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id"))
    return (rows.join(by_node, "node", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce(linked, "id").alias("component_id")))
