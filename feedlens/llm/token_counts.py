"""Token counts of a corpus for every context limit, from one exact histogram of encoded lengths.

Once documents are counted by length, all questions on totals, quantiles and truncation are sums over
the longer or shorter lengths, and no text is read again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches

# how the vocabularies of ranks cut a text before they merge bytes
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1024
# The pattern can't cut a run of very many blanks: its look-ahead runs out of stack. It would take all of the run but
# the last blank, which belongs to the next word, as one piece.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary: a line for each token, its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def _pieces(text: str) -> Iterator[tuple[str, bool]]:
    """The text, with every long run of blanks apart; the flag tells that a part is one piece."""
    start = 0
    for run in _BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield text[start:run.start()], False
        yield text[run.start():end], True
        start = end
    yield text[start:], False


def _lengths(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    import tiktoken
    words, whole = (tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (WORDS, r"(?s).+"))
    size = lambda text: sum(len((whole if one else words).encode_ordinary(part)) for part, one in _pieces(text))
    for batch, _, _ in T.chunks(batches):
        sizes = np.array([size(text) for text in batch.column("text").to_pylist()], np.int64)
        length, docs = np.unique(sizes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(docs)], ["length", "docs"])


def length_histogram(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return (length, docs): how many rows of ``docs`` (text) have each number of tokens; a null text has 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return (map_batches(text, lambda batches: _lengths(batches, shared.value), "length long, docs long")
            .groupBy("length").agg(F.sum("docs").alias("docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length of the histogram, taken as the context limit ``length``: ``docs`` of that length, ``docs_within``
    and ``docs_longer``, their tokens (``tokens_within``, ``tokens_longer``), ``tokens_truncated`` (all tokens left when longer
    documents are cut), and ``quantile`` (the share of documents within).

    For a limit between two lengths take the row of the lower one and add ``docs_longer`` for each token
    more. Without documents there are no rows. Lengths are summed in blocks of ``BLOCK``, then over the blocks."""
    block = F.floor(F.col("length") / BLOCK)
    rows = histogram.withColumn("block", block).withColumn("tokens", F.col("length") * F.col("docs"))
    longest_first = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).select(
        "block", *[F.coalesce(F.sum(c).over(longest_first), F.lit(0)).alias(f"{c}_after") for c in ("docs", "tokens")],
        *[F.sum(c).over(everything).alias(f"all_{c}") for c in ("docs", "tokens")])
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = lambda c: (F.coalesce(F.sum(c).over(longer), F.lit(0)) + F.col(f"{c}_after"))
    return (rows.join(blocks, "block")
            .withColumns({"docs_longer": suffix("docs"), "tokens_longer": suffix("tokens")})
            .select("length", "docs", (F.col("all_docs") - F.col("docs_longer")).alias("docs_within"), "docs_longer",
                    (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_within"), "tokens_longer",
                    (F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("tokens_truncated"),
                    (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile")))
