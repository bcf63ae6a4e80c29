"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Each is made twice: once it predicts each byte of a word from those before it in the word, and once each byte of
the text from those before it, also across words. Their longest n-grams have counts of
their own class; all shorter ones are shared, so an expression too rare for one class falls back to the
same probability in both and says nothing. A text is judged by its most telling words and by the whole of
it, which shows phrases of ordinary words and many mildly telling ones: the difference of the two
log-likelihoods, divided by the length, so long texts and long words have no advantage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches, stored

ORDER, SPAN = 8, 6
DISCOUNT = 0.75
TOP_WORDS = (1, 2)


class Gains(NamedTuple):
    """``keys`` (sorted): n-grams, ``gains``: the log of their toxic over their ordinary probability; the same for
    ``contexts``, n-grams without their last byte, before a byte that isn't known there."""

    keys: np.ndarray
    gains: np.ndarray
    contexts: np.ndarray
    context_gains: np.ndarray

    def of(self, packed: np.ndarray) -> np.ndarray:
        """The gain of each n-gram."""
        if not len(packed) or not len(self.keys):
            return np.zeros(len(packed))
        distinct, place = np.unique(packed, return_inverse=True)
        fallback = _find(self.contexts, self.context_gains, distinct >> np.uint64(8), 0.0)
        return _find(self.keys, self.gains, distinct, fallback)[place]


class ToxicityModel(NamedTuple):
    """Gains within ``words`` and within whole ``texts``. ``weights``: of the top words' gains, the text's gain and the
    constant, for the logistic score."""

    words: Gains
    texts: Gains
    weights: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte of each word and the space after it, packed with up to seven characters before it
    in the same word (a space marks its start); the word of each; and the words before each text."""
    size = len(data)
    blank = np.zeros(size + 1, bool)
    plain = np.full(size + 1, 32, np.uint64)
    plain[:-1] = T.FOLD[data]
    blank[:-1] = (data == 32) | (data >= 9) & (data <= 13)
    blank[-1] = True
    plain[blank] = 32
    first = np.zeros(size + 1, bool)
    first[offsets[:-1]] = True
    inside = ~blank
    starts = inside & (first | np.concatenate([[True], blank[:-1]]))
    place = np.arange(size + 1)
    begin = np.maximum.accumulate(np.where(starts, place, -1))
    depth = place - begin + 1
    # a blank or the next text's first character ends a word; only real blanks are scored as its end
    keep = inside | blank & np.concatenate([[False], inside[:-1]]) & ~first
    packed = plain.copy()
    for k in range(1, ORDER):
        before = np.full(size + 1, 32, np.uint64)
        before[k:] = plain[:-k] if k <= size else before[k:]
        packed |= np.where(depth > k, before, np.where(depth == k, np.uint64(32), np.uint64(0))) << np.uint64(8 * k)
    word = np.cumsum(starts) - 1
    return packed[keep], word[keep], np.concatenate([[0], np.cumsum(starts)])[offsets]


def _text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, packed with the five characters before it, and its text. A run of blanks is one
    space, and there are spaces before a text."""
    plain = T.FOLD[data]
    blank = (data == 32) | (data >= 9) & (data <= 13)
    plain[blank] = 32
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = ~blank
    keep[1:] |= ~blank[:-1] & (doc[1:] == doc[:-1])
    plain, doc = plain[keep].astype(np.uint64), doc[keep]
    packed = plain.copy()
    for k in range(1, SPAN):
        before = np.full(len(plain), 32, np.uint64)
        before[k:] = np.where(doc[k:] == doc[:-k], plain[:-k], np.uint64(32))
        packed |= before << np.uint64(8 * k)
    return packed, doc


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in T.chunks(batches):
        packed, word, before = _grams(data, offsets)
        labels = batch.column("toxic").to_numpy()
        toxic = np.repeat(labels, np.diff(before))[word] if len(word) else np.zeros(0, int)
        across, doc = _text_grams(data, offsets)
        for whole, grams, owner in ((False, packed, toxic), (True, across, labels[doc])):
            for label in (0, 1):
                gram, n = np.unique(grams[owner == label], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(gram), whole)), pa.array(np.full(len(gram), label)), pa.array(T.signed(gram)), pa.array(n)],
                    ["whole", "toxic", "gram", "n"])


def _group(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each value: the sum of the weights (or the number) of equal values, and its group."""
    _, group = np.unique(values, return_inverse=True)
    return np.bincount(group, weights)[group], group


def _shared(grams: np.ndarray, order: int) -> np.ndarray:
    """Kneser-Ney probability of the last character of each distinct n-gram after a context one shorter,
    from the number of different n-grams that continue it, in both classes together."""
    out = np.full(len(grams), 1 / 256)
    for length in range(1, order):
        short = grams & np.uint64((1 << 8 * length) - 1)
        kinds, _ = _group(short)
        total, context = _group(short >> np.uint64(8))
        followers = np.bincount(context[np.unique(short, return_index=True)[1]], minlength=context.max() + 1)[context]
        out = (kinds - DISCOUNT + DISCOUNT * followers * out) / total
    return out


def _gains(grams: np.ndarray, counts: list[np.ndarray], order: int) -> Gains:
    """Compare the counts of each n-gram in ordinary and in toxic texts."""
    shared = _shared(grams, order)
    context = grams >> np.uint64(8)
    logs, fallback = [], []
    for n in counts:
        total, group = _group(context, n)
        followers = np.bincount(group, n > 0)[group]
        rest = np.where(total > 0, DISCOUNT * followers / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1) + rest * shared))
        fallback.append(np.log(rest))
    contexts, index = np.unique(context, return_index=True)
    place = np.argsort(grams)
    return Gains(grams[place], (logs[1] - logs[0])[place], contexts, (fallback[1] - fallback[0])[index])


def _find(keys: np.ndarray, gains: np.ndarray, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, gains[place], other)


def _features(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The highest gains per character among the words of each text, averaged over the top one and the top
    two, and the gain per character of the whole text; 0 for words that a text lacks."""
    begin, end = T.word_bounds(data, offsets)
    texts = len(offsets) - 1
    out = np.zeros((texts, len(TOP_WORDS) + 1))
    if not len(begin):
        return out
    across, owner = _text_grams(data, offsets)
    out[:, -1] = np.bincount(owner, model.texts.of(across), texts) / np.maximum(np.bincount(owner, minlength=texts), 1)
    # a word's gain is its own matter, so each distinct word is judged once
    _, some, place = np.unique(T.span_hashes(data, begin, end), return_index=True, return_inverse=True)
    width = end[some] - begin[some] + 1
    stops = np.cumsum(width)
    distinct = np.append(data, np.uint8(32))[np.arange(stops[-1]) + np.repeat(begin[some] - stops + width, width)]
    distinct[stops - 1] = 32
    packed, word, _ = _grams(distinct, np.array([0, len(distinct)]))
    per_word = (np.bincount(word, model.words.of(packed)) / np.maximum(np.bincount(word), ORDER))[place]
    before = np.searchsorted(begin, offsets)
    doc = np.repeat(np.arange(texts), np.diff(before))
    order = np.lexsort((-per_word, doc))
    rank = np.arange(len(order)) - before[doc[order]]
    for k, top in enumerate(TOP_WORDS):
        chosen = order[rank < top]
        out[:, k] = np.bincount(doc[chosen], per_word[chosen], texts) / top
    return out


def _logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a small ridge on evenly scaled features, by Newton's method."""
    if not len(features):
        return np.zeros(features.shape[1] + 1)
    mean, scale = features.mean(axis=0), np.maximum(features.std(axis=0), 1e-6)
    x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.01
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ mean)


def _feature_rows(batches: Iterable[pa.RecordBatch], model: ToxicityModel, keep: str) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in T.chunks(batches):
        found = _features(data, offsets, model)
        yield pa.RecordBatch.from_arrays([batch.column(keep), *[pa.array(x) for x in found.T]], [keep, "one", "two", "whole"])


def labelled_sample(docs: DataFrame, labels: DataFrame, docs_per_class: int = 20_000, key: str = "doc_id") -> DataFrame:
    """Texts to learn from: (key, text, toxic) for about ``docs_per_class`` of the ``labels`` (key, toxic) of each class, or all if there are fewer.

    The sample is chosen among the labels, by a hash of the key, before any text is read, and only its texts are fetched from
    ``docs`` (key, text). Of texts that share a key, one is taken."""
    labels = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).select(key, F.col("toxic").cast("long").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    every = F.when(F.col("toxic") == 1, -(-sizes.get(1, 0) // docs_per_class) or 1).otherwise(-(-sizes.get(0, 0) // docs_per_class) or 1)
    chosen = labels.where(F.pmod(F.xxhash64(key), every) == 0)
    return stored(docs.select(key, "text").join(F.broadcast(chosen), key).groupBy(key, "toxic").agg(F.max("text").alias("text")), "labelled_texts")


def train_toxicity(labelled: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Fit both models and the score to ``labelled`` (key, text, toxic), a sample such as ``labelled_sample`` takes.

    Two thirds of the rows, chosen by key and text, give the counts and the others the weights of the score. Rows without text or
    label are ignored."""
    spark = labelled.sparkSession
    chosen = labelled.where("text is not null and toxic is not null").select(key, "text", F.col("toxic").cast("long").alias("toxic"))
    sizes = {r["toxic"] for r in chosen.select("toxic").distinct().collect()}
    aside = F.pmod(F.shiftrightunsigned(F.xxhash64(key, "text"), 32), F.lit(3)) == 0
    table = (map_batches(chosen.where(~aside), _count, "whole boolean, toxic long, gram long, n long")
             .groupBy("whole", "gram").agg(F.sum(F.col("n") * (1 - F.col("toxic"))).alias("ordinary"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
             .toArrow())
    if not table.num_rows or len(sizes) < 2:
        none = Gains(*[np.zeros(0)] * 4)
        return ToxicityModel(none, none, np.zeros(len(TOP_WORDS) + 2))
    whole = table["whole"].to_numpy()
    grams, counts = table["gram"].to_numpy().view(np.uint64), [table[c].to_numpy() for c in ("ordinary", "toxic")]
    words, texts = (_gains(grams[of], [n[of] for n in counts], order) for of, order in ((~whole, ORDER), (whole, SPAN)))
    model = ToxicityModel(words, texts, np.zeros(0))
    shared = spark.sparkContext.broadcast(model)
    rows = map_batches(chosen.where(aside), lambda batches: _feature_rows(batches, shared.value, "toxic"),
                       "toxic long, one double, two double, whole double").toArrow()
    features = np.column_stack([rows[c].to_numpy() for c in ("one", "two", "whole")])
    return model._replace(weights=_logistic(features, rows["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """Return (key, score) for every row of ``docs`` (key, text): the probability that the text is toxic.

    A text that is null or has no word has the score of a text without any telling word. Repeated rows are
    scored each, and other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    found = map_batches(rows, lambda batches: _feature_rows(batches, shared.value, "id"),
                        f"id {docs.schema[key].dataType.simpleString()}, one double, two double, whole double")
    one, two, whole, constant = map(float, model.weights)
    sums = F.col("one") * one + F.col("two") * two + F.col("whole") * whole + constant
    return found.select(F.col("id").alias(key), (1 / (1 + F.exp(-sums))).alias("score"))
