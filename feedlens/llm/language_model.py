"""Log-bilinear language model: trained on every partition in numpy with noise-contrastive
estimation, averaged by Spark, and normalised exactly with matrix products.

The network predicts the class of a token from the classes of the two before. The end of the text and
the most frequent words are classes of their own; the other words are dealt over shared classes by their
hash, which gives each about the same share of the tokens. Within a shared class, a second log-bilinear
model predicts the word from the token before. Every word of the training texts has a vector there, so
the vocabulary grows with the texts, and all probabilities add up to one.

With a score that is a sum of one term for each context word, exp(score) is a product, and the
normalisers of all pairs of context words are one matrix product. Those within a class depend on one token
and are summed over the words by Spark. Scoring a token then takes a few table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches, stored

HEADS, SHARED, WIDTH = 1024, 1024, 16
LEAST_WORDS = 64
END = 0
PRIOR = 8.0
CLASS_BITS = 40
END_HASH = np.uint64(1)
BATCH, NOISE = 4096, 32
FLUSH = 1 << 20


class Lexicon(NamedTuple):
    """Frequent words of the training texts by the low bits of their hash, one for each slot; the others are
    looked up with a join. ``heads`` has the class of a word that is one of its own, else 0; the last
    ``shared`` classes are those of several words."""

    keys: np.ndarray
    counts: np.ndarray
    heads: np.ndarray
    class_counts: np.ndarray
    shared: int
    train_tokens: int
    train_words: int


class Model(NamedTuple):
    """log P(class w | the class before, the one before that) = near[a, w] + far[b, w] - norm[a, b], where
    near = before @ target.T + bias and far = second @ target.T."""

    before: np.ndarray
    second: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    norm: np.ndarray

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """near and far; cheaper to compute in every task than to send."""
        return self.before @ self.target.T + self.bias, self.second @ self.target.T


class WordModel(NamedTuple):
    """Weight of a word after class a: (its count + 0.5) * exp(vector . contexts[a] - |vector|^2 / 2); an unseen word
    has 0.5. ``norm[c, a]``: log of the sum of weights in shared class c. ``rows``: for each slot of the
    lexicon the place of its word in ``vectors``; the first one is zero."""

    contexts: np.ndarray
    norm: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text with an end token after each, and where each text begins."""
    found = T.words(data, offsets)
    ends = np.cumsum(found.per_doc)
    return np.insert(found.hashes, ends, END_HASH), np.concatenate([[0], (ends + np.arange(1, len(ends) + 1))[:-1]])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, added up over many texts before they are sent on."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(T.signed(words)), pa.array(counts)], ["word", "n"])

    for _, data, offsets in T.chunks(batches):
        new, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
        words, place = np.unique(np.concatenate([words, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(words)).astype(np.int64)
        if len(words) > FLUSH:
            yield rows()
            words, counts = words[:0], counts[:0]
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """Return (word, n): hash and count of every distinct word of ``docs`` (text) and of the end token."""
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(text, _count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(counts: DataFrame, words: int = 1 << 18, slots: int = 1 << 20) -> Lexicon:
    """The ``words`` most frequent words, of which the more frequent one keeps a contested slot."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(words).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64)[::-1], top["n"].to_numpy()[::-1]
    keys, held, heads = np.zeros(slots, np.uint64), np.zeros(slots, np.int64), np.zeros(slots, np.int16)
    place = (hashes & np.uint64(slots - 1)).astype(np.int64)
    keys[place], held[place] = hashes, n
    kept = np.flatnonzero(held)
    by_count = kept[np.lexsort((keys[kept], -held[kept]))]
    own = by_count[keys[by_count] != END_HASH][:HEADS - 1]
    heads[own] = np.arange(1, len(own) + 1)
    shared = 1
    while shared < SHARED and 2 * shared * LEAST_WORDS <= total[1] - len(own):
        shared *= 2
    number = F.shiftrightunsigned("word", CLASS_BITS).bitwiseAND(shared - 1)
    sums = counts.where(F.col("word") != int(END_HASH)).groupBy(number.alias("number")).agg(F.sum("n").alias("n")).toArrow()
    rest = np.zeros(shared)
    rest[sums["number"].to_numpy()] = sums["n"].to_numpy()
    rest -= np.bincount(_number(keys[own], shared), held[own], shared)
    class_counts = np.concatenate([[held[int(END_HASH)]], held[own], rest])
    return Lexicon(keys, held, heads, class_counts, shared, total[0] or 0, total[1])


def _number(hashes: np.ndarray, shared: int) -> np.ndarray:
    """Which of the shared classes each word belongs to if it has none of its own."""
    return (hashes >> np.uint64(CLASS_BITS) & np.uint64(shared - 1)).astype(np.int64)


def _look_up(lexicon: Lexicon, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each word, and whether it is the slot's own; the end token always is."""
    slot = (hashes & np.uint64(len(lexicon.keys) - 1)).astype(np.int64)
    return slot, (lexicon.keys[slot] == hashes) & (lexicon.counts[slot] > 0) | (hashes == END_HASH)


def _classes(lexicon: Lexicon, hashes: np.ndarray, slot: np.ndarray, own: np.ndarray) -> np.ndarray:
    head = np.where(own, lexicon.heads[slot], 0)
    first = len(lexicon.class_counts) - lexicon.shared
    return np.where((head > 0) | (hashes == END_HASH), head, first + _number(hashes, lexicon.shared)).astype(np.int64)


def _context(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two tokens before each; before a text there are end tokens."""
    near, far = np.full(len(classes), END), np.full(len(classes), END)
    near[1:], far[2:] = classes[:-1], classes[:-2]
    far[starts] = END
    return near, far


def _start(lexicon: Lexicon) -> list[np.ndarray]:
    """Context vectors, position weights, target vectors and biases; at first the network is the class frequencies."""
    random, size = np.random.default_rng(7), len(lexicon.class_counts)
    share = (lexicon.class_counts + 0.5) / (lexicon.class_counts + 0.5).sum()
    return [random.normal(0, 0.1, (size, WIDTH)), np.ones((2, WIDTH)), np.zeros((size, WIDTH)), np.log(share)]


def _train(batches: Iterable[pa.RecordBatch], lexicon: Lexicon, rate: float) -> Iterator[pa.RecordBatch]:
    context, position, target, bias = _start(lexicon)
    noise_share, size = np.exp(bias), len(bias)
    offset = bias + np.log(NOISE)
    seen, random = 0, np.random.default_rng(11)
    squares = [np.full_like(x, 1e-2) for x in (context, position, target, bias)]
    scatter = lambda place, rows: np.bincount(
        (place[:, None] * WIDTH + np.arange(WIDTH)).ravel(), rows.ravel(), size * WIDTH).reshape(size, WIDTH)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for _, data, offsets in T.chunks(batches):
        hashes, starts = _tokens(data, offsets)
        slot, own = _look_up(lexicon, hashes)
        classes = _classes(lexicon, hashes, slot, own)
        near, far = _context(classes, starts)
        order = random.permutation(len(classes))
        noise = random.choice(size, (-(-len(order) // BATCH), NOISE), p=noise_share)
        for k, drawn in enumerate(noise):
            rows = order[k * BATCH:(k + 1) * BATCH]
            a, b, w = context[near[rows]], context[far[rows]], classes[rows]
            hidden = a * position[0] + b * position[1]
            true = sigmoid(-((hidden * target[w]).sum(1) + bias[w] - offset[w]))
            false = -sigmoid(hidden @ target[drawn].T + bias[drawn] - offset[drawn])
            back = true[:, None] * target[w] + false @ target[drawn]
            by_noise = np.zeros_like(target)
            np.add.at(by_noise, drawn, false.T @ hidden)
            steps = (scatter(near[rows], back * position[0]) + scatter(far[rows], back * position[1]),
                     np.stack([(back * a).sum(0), (back * b).sum(0)]),
                     scatter(w, true[:, None] * hidden) + by_noise,
                     np.bincount(w, true, size) + np.bincount(drawn, false.sum(0), size))
            for value, step, square in zip((context, position, target, bias), steps, squares):
                step /= len(rows)
                square += step * step
                value += rate * step / np.sqrt(square)
        seen += len(classes)
    if seen:
        flat = np.concatenate([x.ravel() for x in (context, position, target, bias)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * seen), pa.array(np.full(len(flat), seen))],
            ["place", "value", "weight"])


def train_model(docs: DataFrame, shared: Broadcast[Lexicon], rate: float = 0.05) -> Model:
    """Train on every text of ``docs`` (text): each task on its own texts from the same start; the network is the
    mean of theirs, weighted by tokens. Without texts it is the class frequencies."""
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    parts = _start(shared.value)
    mean = (map_batches(text, lambda batches: _train(batches, shared.value, rate), "place int, value double, weight long")
            .groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow())
    if mean.num_rows:
        flat = np.zeros(mean.num_rows)
        flat[mean["place"].to_numpy()] = mean["value"].to_numpy()
        cuts = np.cumsum([x.size for x in parts])[:-1]
        parts = [x.reshape(old.shape) for x, old in zip(np.split(flat, cuts), parts)]
    context, position, target, bias = parts
    model = Model(*(x.astype(np.float32) for x in (context * position[0], context * position[1], target, bias, np.zeros(0))))
    near, far = model.terms()
    return model._replace(norm=np.log(np.exp(near) @ np.exp(far).T))


def _even(context: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Context vectors with mean 0 and no correlation between their parts over all tokens."""
    share = (class_counts + 0.5) / (class_counts + 0.5).sum()
    centred = context - share @ context
    values, axes = np.linalg.eigh((centred * share[:, None]).T @ centred)
    return (centred @ axes / np.sqrt(np.maximum(values, 1e-6 * values.max() + 1e-12))).astype(np.float32)


def _sum_contexts(batches: Iterable[pa.RecordBatch], lexicon: Lexicon, contexts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each word of the shared classes: its count and the sum of the vectors of the tokens before it."""
    first = len(lexicon.class_counts) - lexicon.shared
    words, sums = np.zeros(0, np.uint64), np.zeros((0, WIDTH + 1))

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(T.signed(words)), pa.array(sums[:, 0].astype(np.int64)), *[pa.array(x) for x in sums[:, 1:].T.copy()]],
            ["word", "n", *[f"s{k}" for k in range(WIDTH)]])

    def merge(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        hashes, values = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        return hashes[order][starts], np.add.reduceat(values[order], starts) if len(starts) else values

    held, size = [(words, sums)], 0
    for _, data, offsets in T.chunks(batches):
        hashes, starts = _tokens(data, offsets)
        classes = _classes(lexicon, hashes, *_look_up(lexicon, hashes))
        near, _ = _context(classes, starts)
        rest = classes >= first
        held.append(merge([(hashes[rest], np.column_stack([np.ones(rest.sum(), np.float32), contexts[near[rest]]]))]))
        size += len(held[-1][0])
        if size > FLUSH // 2:
            words, sums = merge(held)
            held, size = [(words, sums)], len(words)
            if size > FLUSH // 4:
                yield rows()
                held, size = [(words[:0], sums[:0])], 0
    words, sums = merge(held)
    yield rows()


def _weights(n: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Log of the words' weights, without the part that depends on the context."""
    return np.log(n + 0.5) - (vectors.astype(float) ** 2).sum(1) / 2


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)


def _sum_weights(batches: Iterable[pa.RecordBatch], contexts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum of the weights of all words in each class, after every context; a class lies in one partition."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            part = batch.slice(start, 2048)
            number, vectors = part.column("number").to_numpy(), _vectors(part.column("vector"))
            order = np.argsort(number, kind="stable")
            fixed = _weights(part.column("n").to_numpy(), vectors)[order].astype(np.float32)
            starts = np.flatnonzero(np.diff(number[order], prepend=-1))
            sums = np.add.reduceat(np.exp(vectors[order] @ contexts.T + fixed[:, None]), starts)
            for c, row in zip(number[order][starts].tolist(), sums):
                total[c] = total[c] + row if c in total else row.astype(float)
    for c, row in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([c]), pa.array([row])], ["number", "total"])


def train_words(docs: DataFrame, shared: Broadcast[Lexicon], model: Model) -> tuple[DataFrame, WordModel]:
    """Fit the prediction within the shared classes to ``docs`` (text); return (word, n, vector) of their words too.

    A word's vector is one Newton step from its plain share of the class: how the mean context before it
    differs from that before all such words, drawn to 0 as if ``PRIOR`` more of them were average."""
    lexicon = shared.value
    contexts = _even(model.before.astype(float), lexicon.class_counts)
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    names = [f"s{k}" for k in range(WIDTH)]
    sums = stored(map_batches(text, lambda batches: _sum_contexts(batches, shared.value, contexts),
                              "word long, n long, " + ", ".join(f"{c} double" for c in names))
                  .groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(c).cast("float").alias(c) for c in names]), "word_contexts")
    whole = sums.agg(*[F.sum(c).alias(c) for c in ("n", *names)]).first()
    mean = [(whole[c] or 0.0) / (whole["n"] or 1) for c in names]
    words = sums.select("word", "n", F.array(*[
        ((F.col(c) - F.col("n") * m) / (F.col("n") + PRIOR)).cast("float") for c, m in zip(names, mean)]).alias("vector"))
    number = F.shiftrightunsigned("word", CLASS_BITS).bitwiseAND(lexicon.shared - 1)
    totals = map_batches(words.select(number.alias("number"), "n", "vector").repartition("number"),
                         lambda batches: _sum_weights(batches, contexts), "number long, total array<double>").toArrow()
    norm = np.full((lexicon.shared, len(contexts)), 0.5)
    for c, row in zip(totals["number"].to_pylist(), totals["total"]):
        norm[c] += row.values.to_numpy()
    top = words.orderBy(F.desc("n"), "word").limit(int((lexicon.counts > 0).sum())).toArrow().combine_chunks()
    hashes = top["word"].to_numpy().view(np.uint64)
    slot, own = _look_up(lexicon, hashes)
    rows = np.zeros(len(lexicon.keys), np.int32)
    rows[slot[own]] = np.flatnonzero(own) + 1
    vectors = np.concatenate([np.zeros((1, WIDTH), np.float32), *[_vectors(x) for x in top["vector"].chunks]])
    return words, WordModel(contexts, np.log(norm).astype(np.float32), rows, vectors)


def _score(batches: Iterable[pa.RecordBatch], lexicon: Lexicon, model: Model, inner: WordModel) -> Iterator[pa.RecordBatch]:
    logs = np.log10(lexicon.counts + 0.5)
    fixed = np.zeros(len(lexicon.keys))
    held = np.flatnonzero(inner.rows)
    fixed[held] = _weights(lexicon.counts[held], inner.vectors[inner.rows[held]])
    first = len(lexicon.class_counts) - lexicon.shared
    by_near, by_far = model.terms()
    for batch, data, offsets in T.chunks(batches):
        hashes, starts = _tokens(data, offsets)
        slot, own = _look_up(lexicon, hashes)
        classes = _classes(lexicon, hashes, slot, own)
        near, far = _context(classes, starts)
        network = by_near[near, classes].astype(float) + by_far[far, classes] - model.norm[near, far]
        shared = np.flatnonzero(classes >= first)
        network[shared] -= inner.norm[classes[shared] - first, near[shared]]
        known = shared[own[shared]]
        network[known] += fixed[slot[known]] + np.einsum(
            "ij,ij->i", inner.vectors[inner.rows[slot[known]]], inner.contexts[near[known]])
        sums = lambda values: np.add.reduceat(values, starts)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(np.append(starts, len(hashes))))[~own]
        ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
        rest = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(T.signed(hashes[~own])), pa.array(near[~own].astype(np.int32))], ["word", "near"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sums(np.ones(len(hashes), np.int64))), pa.array(sums((own & (lexicon.counts[slot] > 0)).astype(np.int64))),
             pa.array(sums(np.where(own, logs[slot], 0.0))), pa.array(sums(network) / np.log(10)), rest],
            ["row", "n_tokens", "n_known", "counted", "network", "rest"])


def _score_rest(batches: Iterable[pa.RecordBatch], contexts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Log weights of words that were looked up with a join; those without a count are unseen."""
    for batch in batches:
        n = batch.column("n").fill_null(0).to_numpy(zero_copy_only=False)
        weight, seen = np.full(len(n), np.log(0.5)), np.flatnonzero(n)
        vectors = _vectors(batch.column("vector"))
        weight[seen] = _weights(n[seen], vectors) + np.einsum("ij,ij->i", vectors, contexts[batch.column("near").to_numpy()[seen]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array((n > 0).astype(np.int64)), pa.array(np.log10(n + 0.5)), pa.array(weight / np.log(10))],
            ["id", "known", "counted", "network"])


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return (key, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (key, text).

    Tokens are a text's words and one end token. ``n_known`` of them occur in ``training`` (text), which has
    ``train_tokens``. ``score`` is the model's log10 probability of the text, ``base_score`` that of smoothed
    counts of single words. A null text is empty: just the end token. Repeated rows and null
    keys are scored each; without training texts all tokens are unknown."""
    lexicon = build_lexicon(stored(word_counts(training), "word_counts"))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(lexicon)
    model = train_model(training, shared)
    vocabulary, inner = train_words(training, shared, model)
    network, contexts = context.broadcast((model, inner)), inner.contexts
    numbered = docs.select(
        F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("id")).alias("row"),
        F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    scored = stored(map_batches(
        numbered, lambda batches: _score(batches, shared.value, *network.value),
        f"row struct<key:{kind},id:long>, n_tokens long, n_known long, counted double, network double, "
        "rest array<struct<word:long,near:int>>"), "scored_texts")
    looked_up = (scored.select("row.id", F.explode("rest").alias("token")).select("id", "token.word", "token.near")
                 .join(vocabulary, "word", "left").select("id", "near", "n", "vector"))
    found = (map_batches(looked_up, lambda batches: _score_rest(batches, contexts),
                         "id long, known long, counted double, network double")
             .groupBy("id").agg(*[F.sum(c).alias(f"rest_{c}") for c in ("known", "counted", "network")]))
    words, tokens = lexicon.train_words, lexicon.train_tokens
    whole = lambda c, rest: F.col(c) + F.coalesce(rest, F.lit(0))
    return (scored.drop("rest").withColumn("id", F.col("row.id")).join(found, "id", "left").select(
        F.col("row.key").alias(key), "n_tokens", whole("n_known", "rest_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (whole("counted", "rest_counted") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (words + 1)))).alias("base_score"),
        whole("network", "rest_network").alias("score")))
