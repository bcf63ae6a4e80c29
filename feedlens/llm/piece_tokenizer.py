"""SentencePiece encoding and decoding in one pass over each word.

An Aho-Corasick automaton of all pieces reports, at each character, every piece that ends there, the
longest first. Each of them extends the best path to where it begins, and the best extension is kept, so
the last position has the encoding of the whole word. With a unigram model the best path has the highest sum of
scores. A BPE model has one valid path: two pieces may follow each other only where its merges, applied
to both together, leave them apart. Encodings are those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches

SPACE = "▁"
# stands for a space sign that the text itself has; no valid text holds this code point
_SIGN = "\ud800"
MOST_CACHED = 500_000
# a piece never holds a space after another character, so words are encoded apart
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel(NamedTuple):
    """Pieces by text with id and score, the ids of the 256 byte pieces, and the bytes of every id."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    outputs: tuple[bytes, ...]
    merges: bool


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model with byte fallback that leaves texts as they are but for the
    space before them."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not model.trainer_spec.byte_fallback:
        raise ValueError("only models with byte fallback that don't change the text are supported")
    pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
    outputs = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
    for value, i in enumerate(byte_ids):
        outputs[i] = bytes([value])
    return PieceModel(pieces, tuple(byte_ids), tuple(outputs), model.trainer_spec.model_type == proto.TrainerSpec.BPE)


class Encoder:
    """Encodes words, each once as long as it is remembered."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece in model.pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.unknown = min((score for _, score in model.pieces.values()), default=0.0) - 10

    def _merged(self, text: str) -> list[str]:
        """The merges themselves: the pair with the highest score first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.model.pieces.get(a + b, (0, -np.inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            k = pairs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        # merging only stops when no two neighbours make a piece
        return left + right not in self.model.pieces and self._merged(left + right) == [left, right]

    def _merge_path(self, word: str) -> list[str]:
        """For each position, the last piece of the encoding up to there; the merges allow only one."""
        last, apart = [""] * (len(word) + 1), self.apart
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end]:
                continue
            before = last[end - len(piece)]
            if before:
                fits = apart.get((before, piece))
                if fits is None:
                    if len(apart) >= MOST_CACHED:
                        apart.clear()
                    fits = apart[before, piece] = self._stay_apart(before, piece)
                if not fits:
                    continue
            last[end] = piece
        return last

    def _score_path(self, word: str) -> list[str]:
        """For each position, the last piece of the way there with the highest sum of scores."""
        last, score, settled = [""] * (len(word) + 1), [0.0] + [-np.inf] * len(word), 0
        for end, piece in self.automaton.iter(word):
            while settled < end:
                settled += 1
                if not last[settled]:
                    score[settled] = score[settled - 1] + self.unknown
            end += 1
            reached = score[end - len(piece)] + self.model.pieces[piece][1]
            if reached > score[end]:
                last[end], score[end] = piece, reached
        return last

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Best path through ``word``; characters without a piece become bytes."""
        pieces = self.model.pieces
        last = self._merge_path(word) if self.model.merges else self._score_path(word)
        out: list[int] = []
        end = len(word)
        while end:
            if last[end]:
                out.append(pieces[last[end]][0])
                end -= len(last[end])
            else:
                end -= 1
                out += [self.model.byte_ids[b] for b in reversed((SPACE if word[end] == _SIGN else word[end]).encode())]
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; where it has the sign that stands for a space, that sign's bytes."""
        if not text:
            return []
        known, ids = self.words, []
        for word in _WORD.findall(SPACE + text.replace(SPACE, _SIGN).replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                if len(known) >= MOST_CACHED // 2:
                    self.older, self.words = known, {}
                    known = self.words
                found = known[word] = self.older.get(word) or self.encode_word(word)
            ids += found
        return ids


_ENCODERS: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """The worker process's encoder, which keeps its words from task to task."""
    if shared.value is not getattr(_ENCODERS.get(0), "model", None):
        _ENCODERS[0] = Encoder(shared.value)
    return _ENCODERS[0]


def _encode(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(shared)
    for batch, _, _ in T.chunks(batches):
        ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
        flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
        yield batch.append_column("token_ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))


def _texts(ids: np.ndarray, ends: np.ndarray, table: np.ndarray, begin: np.ndarray) -> pa.Array:
    """Texts of runs of ids that stop at ``ends``; ``table`` has the bytes of every id, from ``begin`` on."""
    width = begin[ids + 1] - begin[ids]
    data = table[np.arange(width.sum()) + np.repeat(begin[ids] - np.cumsum(width) + width, width)]
    stops = np.concatenate([[0], np.cumsum(width)])[ends]
    full = np.flatnonzero(stops[1:] > stops[:-1])
    spaces = full[data[stops[full]] == 32]
    kept = np.delete(data, stops[spaces]).tobytes()
    stops -= np.searchsorted(spaces, np.arange(len(stops)))
    try:
        kept.decode()
    except UnicodeDecodeError:  # the ids can cut a character
        return pa.array([kept[x:y].decode(errors="replace") for x, y in zip(stops, stops[1:])], pa.string())
    return pa.StringArray.from_buffers(len(stops) - 1, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(kept))


def _decode(batches: Iterable[pa.RecordBatch], outputs: tuple[bytes, ...], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    table = np.frombuffer(b"".join(outputs), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(x) for x in outputs])])
    for batch in batches:
        start, stops = 0, batch.column("token_ids").offsets.to_numpy().astype(np.int64)
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(stops, stops[start] + most, side="right")) - 1, start + 1)
            part = batch.slice(start, min(stop, batch.num_rows) - start)
            ends = stops[start:start + part.num_rows + 1]
            ids = batch.column("token_ids").values.slice(ends[0], ends[-1] - ends[0]).to_numpy(zero_copy_only=False)
            yield part.append_column("decoded", _texts(ids, ends - ends[0], table, begin))
            start += part.num_rows


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` to ``docs``; a null text has none, like an empty one. All other columns stay, but one
    of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("token_ids")
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return (map_batches(whole, lambda batches: _encode(batches, shared),
                        f"row {whole.schema['row'].dataType.simpleString()}, text string, token_ids array<int>")
            .select("row.*", "token_ids"))


def decode_tokens(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``encoded`` (token_ids and any columns but ``decoded``) with the text of the ids as ``decoded``.
    Null ids make an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model.outputs)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_batches(encoded, lambda batches: _decode(batches, shared.value), f"{schema}, decoded string")
