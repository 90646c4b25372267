"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model's normaliser, pieces and byte fallback are compiled into one transducer: its arcs
read a piece's characters and write its id, and a character without a piece reads as its
bytes.  Composed with an input, it gives a lattice whose paths are all segmentations; the
tropical-semiring shortest path (least sum of weights) is the encoding.

For unigram models an arc weighs the negative score of its piece.  For BPE models a path is
the encoding exactly when no merge would cross a border between two of its pieces, which
depends on these two pieces alone.  The transducer therefore remembers the last piece and
gives arcs that BPE would have merged across an infinite weight.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from basketry.llm.word_table import WordTable, slices

SPACE = "▁"
#: Weight of reading a character as bytes: more than any piece.
FALLBACK = 1e6
#: Pairs of pieces whose border is remembered.
MOST_BORDERS = 300_000
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM = 1


class Transducer:
    """Encodes and decodes texts as the SentencePiece model ``proto`` (its file's bytes) does.

    Supports unigram and BPE models whose normaliser leaves characters as they are and
    whose pieces have white space only at their start.
    """

    def __init__(self, proto: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(proto)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model's normaliser rewrites characters")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("a piece has white space after another character")
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.names = [p.piece for p in model.pieces]
        self.merging = model.trainer_spec.model_type != UNIGRAM
        self.surfaces = [
            b"" if p.type not in (NORMAL, USER_DEFINED, BYTE)
            else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
            else p.piece.replace(SPACE, " ").encode()
            for p in model.pieces
        ]
        self._borders: dict[int, bool] = {}
        # States of the transducer: the characters that lead on, and under "" what a piece's end writes.
        self.start: dict = {}
        for piece, (i, score) in self.pieces.items():
            state = self.start
            for c in piece:
                state = state.setdefault(c, {})
            state[""] = (i, 1.0 if self.merging else -score)
        # Nothing crosses the start of white space, nor a line break if no piece has one.
        line = "" if any("\n" in p for p in self.pieces) else "\n"
        self._words = re.compile(rf"[ {SPACE}]*[^ {SPACE}{line}]+|[ {SPACE}]+" + (r"|\n+" if line else ""))

    def words(self, text: str) -> list[str]:
        """Parts of the normalised text that are encoded independently."""
        return self._words.findall(self.prefix + text) if text else []

    def _merged(self, text: str) -> list[str]:
        """What repeated merging of the best-scored neighbours, leftmost first, makes of a text."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.pieces.get(a + b, (0, -math.inf))[1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -math.inf:
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts

    def _stands(self, left: int, right: int) -> bool:
        """True when merging the text of two pieces keeps the border between them."""
        pair = [self.names[left], self.names[right]]
        return self._merged("".join(pair)) == pair

    def shortest_path(self, word: str) -> list[int]:
        """Ids of the least-weight path through the lattice of one word."""
        text = word.replace(" ", SPACE)
        n, start, borders, merging = len(text), self.start, self._borders, self.merging
        weight, came, wrote = [0.0] + [math.inf] * n, [0] * (n + 1), [None] * (n + 1)
        for i in range(n):
            here, last, state = weight[i], wrote[i], start
            for j in range(i, n):
                state = state.get(text[j])
                if state is None:
                    break
                arc = state.get("")
                if arc is None or here + arc[1] >= weight[j + 1]:
                    continue
                if merging and last.__class__ is int:
                    border = last << 32 | arc[0]
                    stands = borders.get(border)
                    if stands is None:
                        if len(borders) > MOST_BORDERS:
                            borders.clear()
                        stands = borders[border] = self._stands(last, arc[0])
                    if not stands:
                        continue  # infinite weight
                weight[j + 1], came[j + 1], wrote[j + 1] = here + arc[1], i, arc[0]
            if text[i] not in self.pieces and here + FALLBACK < weight[i + 1]:
                raw = [self.bytes[b] for b in text[i].encode()] if self.bytes else [self.unknown]
                weight[i + 1], came[i + 1], wrote[i + 1] = here + FALLBACK, i, raw
        path, at = [], n
        while at:
            path.append(wrote[at])
            at = came[at]
        ids = []
        for written in reversed(path):
            ids.append(written) if written.__class__ is int else ids.extend(written)
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for w in self.words(text) for i in self.shortest_path(w)]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; control pieces have none, and broken bytes become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.prefix)


@functools.cache
def _compiled(proto: bytes) -> tuple[Transducer, WordTable]:
    t = Transducer(proto)
    return t, WordTable(lambda words: map(t.shortest_path, words))


def _encoded(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    transducer, table = _compiled(model.value)
    for part in slices(batches):
        texts = [t or "" for t in part.column(1).to_pylist()]
        ids, lengths = table([transducer.words(t) for t in texts])
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        same = [transducer.decode(ids[a:b].tolist()) == t for a, b, t in zip(ends, ends[1:], texts, strict=False)]
        columns = [
            part.column(0),
            pa.array(lengths, pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())),
            pa.array(same),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_ids", "ids", "round_trip"])


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, n_ids, ids, round_trip.

    ``model`` holds the bytes of a SentencePiece model file.  ``round_trip`` tells whether
    decoding the ids gives the text back; only texts that hold U+2581 themselves, which
    stands for a space, may fail.  NULL and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(
        functools.partial(_encoded, model=shared), "doc_id long, n_ids long, ids array<int>, round_trip boolean"
    )
