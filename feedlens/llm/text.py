"""Words and hashes of whole Arrow batches of texts, computed on their UTF-8 bytes with numpy.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z count as a-z.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_FACTOR = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = mix(FOLD.astype(np.uint64) + np.uint64(_FACTOR))
_BYTE_VALUE[~_WORD_BYTE] = 0
EXACT_BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(_FACTOR))


def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_FACTOR, 1), _powers(_FACTOR, 1)]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2**64, and of its inverse; kept up to the usual chunk."""
    if len(_POWERS[0]) >= length:
        return _POWERS[0], _POWERS[1]
    size = max(length, CHUNK_BYTES)
    made = [_powers(_FACTOR, size), _powers(pow(_FACTOR, -1, 1 << 64), size)]
    if size <= 4 * CHUNK_BYTES:
        _POWERS[:] = made
    return made[0], made[1]


class Words(NamedTuple):
    """Hash and document index of each word of a chunk, in order, and words per document."""

    hashes: np.ndarray
    doc: np.ndarray
    per_doc: np.ndarray


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column without nulls."""
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``limit`` text bytes (one row at least), so memory
    follows the longest text and not the number of rows in a batch."""
    for batch in batches:
        _, ends = string_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            part = batch.slice(start, min(max(stop, start + 1), batch.num_rows) - start)
            yield (part, *string_buffers(part.column(column)))
            start += part.num_rows


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word of a chunk, and the one after its last; texts stay apart."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD_BYTE[data]
    starts_here = np.zeros(len(data) + 1, bool)
    starts_here[offsets] = True
    begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | starts_here[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | starts_here[1:])) + 1
    return begin, end


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """A hash of the bytes from each begin to its end. ``values`` has a number for each byte; equal numbers make
    bytes count as equal, by default A-Z and a-z."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of every text of a chunk."""
    begin, end = word_bounds(data, offsets)
    per_doc = np.diff(np.searchsorted(begin, offsets))
    return Words(span_hashes(data, begin, end), np.repeat(np.arange(len(per_doc)), per_doc), per_doc)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document index of each run of ``size`` words; a shorter text is one run."""
    hashes, doc, per_doc = found
    if len(hashes) == 0:
        return hashes, doc
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    owner = np.concatenate([doc, np.full(size - 1, -1)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        same = owner[k:k + len(hashes)] == doc
        total += np.where(same, padded[k:k + len(hashes)], np.uint64(0)) * np.uint64(2 * k * _FACTOR + 1 & (1 << 64) - 1)
    first = np.cumsum(per_doc) - per_doc
    place = np.arange(len(hashes)) - first[doc]
    keep = (place + size <= per_doc[doc]) | (place == 0)
    return mix(total[keep]), doc[keep]


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long type."""
    return values.view(np.int64)
