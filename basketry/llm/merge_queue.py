"""Byte-pair encoding with a queue of merges, and decoding.

A piece of text starts as its single characters in a doubly linked list.  A priority queue
holds the merges possible between neighbours, best rank first, then leftmost.  Taking one
joins two symbols and queues the merges that the new symbol allows; entries whose symbols
have changed since are stale and skipped.  A piece of n characters takes n log n steps.

Decoding puts the vocabulary's strings of the ids in a row, one space between them.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.word_table import PlainLetters, WordTable, slices

#: Pieces that a worker remembers apart from whole words, and the longest such piece.
KEPT_PIECES, LONGEST_KEPT = 500_000, 64


class MergeQueue:
    """Encodes words and decodes ids as the tokenizer ``definition`` (its JSON text) does.

    The tokenizer's own normaliser and splitter cut a word into pieces.  Words must not
    have ASCII white space, and no piece may cross it.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        rules = json.loads(definition)
        model = rules["model"]
        unsupported = ["dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"]
        if model["type"] != "BPE" or rules["decoder"] or any(model.get(k) for k in unsupported):
            raise ValueError("only plain BPE models without a decoder are supported")
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.vocab, self.merges = vocab, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = rank, vocab[left.removesuffix(self.suffix) + right]
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        longest_first = sorted(added, key=len, reverse=True)
        self.added, self.find_added = added, re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        names = {i: s for s, i in (vocab | added).items()}
        self.strings = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())
        self.piece_ids = functools.lru_cache(KEPT_PIECES)(self._piece_ids)
        self.plain = PlainLetters(self.split)

    def split(self, text: str) -> list[str]:
        """Pieces of a text in the characters of the vocabulary."""
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return [p for p, _ in self.splitter.pre_tokenize_str(normal)] if self.splitter else [normal]

    def merge(self, symbols: list[int]) -> list[int]:
        """Join neighbouring ids by the best merge until none is left."""
        n, merges = len(symbols), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(merges[p][0], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merges]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            found = merges.get((symbols[i], symbols[j])) if j < n else None
            if found is None or found[0] != rank:
                continue  # stale: one of the two symbols has changed
            symbols[i], symbols[j] = found[1], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := merges.get((found[1], symbols[k]))) is not None:
                    heapq.heappush(queue, (new[0], i))
            if (h := before[i]) >= 0 and (new := merges.get((symbols[h], found[1]))) is not None:
                heapq.heappush(queue, (new[0], h))
        return [s for s in symbols if s >= 0]

    def _piece_ids(self, piece: str) -> list[int]:
        vocab = self.vocab
        whole = vocab.get(piece + self.suffix) if len(piece) == 1 else None
        if whole is not None:
            return [whole]
        return self.merge([*[vocab[c] for c in piece[:-1]], vocab[piece[-1] + self.suffix]])

    def _ids(self, pieces: list[str]) -> list[int]:
        found = [self.piece_ids(p) if len(p) <= LONGEST_KEPT else self._piece_ids(p) for p in pieces]
        return found[0] if len(found) == 1 else [i for ids in found for i in ids]

    def encode(self, word: str) -> list[int]:
        """Ids of a word; the strings of added tokens count as these tokens."""
        plain = self.plain.pieces(word)
        if plain is not None:
            return self._ids(plain)
        ids, at = [], 0
        for token in self.find_added.finditer(word):
            ids += [*self._ids(self.split(word[at : token.start()])), self.added[token.group()]]
            at = token.end()
        return ids + self._ids(self.split(word[at:]))

    def decode(self, ids: np.ndarray, n_ids: np.ndarray) -> pa.Array:
        """Texts of runs of ids: ``n_ids`` gives the length of each run."""
        ends = np.concatenate([[0], np.cumsum(n_ids)])
        strings = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.strings.take(pa.array(ids)))
        return pc.binary_join(strings, pa.scalar(" ", pa.large_string()))


@functools.cache
def _table(definition: str) -> tuple[MergeQueue, WordTable]:
    queue = MergeQueue(definition)
    return queue, WordTable(lambda words: [queue.encode(w.decode()) for w in words])


def _encode(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    queue, table = _table(definition.value)
    for part in slices(batches):
        ids, n_ids = table([(t.as_py() or b"").split() for t in part.column(1).cast(pa.binary())])
        ends, raw = np.cumsum(4 * n_ids).tolist(), ids.astype("<u4").tobytes()
        columns = [
            part.column(0),
            pa.array(n_ids, pa.int64()),
            pa.array([raw[a:b] for a, b in zip([0, *ends], ends)], pa.binary()),
            queue.decode(ids, n_ids).cast(pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "decoded"])


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, ids, decoded.

    ``ids`` holds little-endian 32-bit numbers; ``decoded`` is what they decode to.  A NULL
    text counts as empty and has no ids.  Repeated rows and NULL doc_ids are encoded like
    any other; further columns are ignored.  A text is encoded whole, whatever its length;
    its ids and their text must fit a worker's memory.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        functools.partial(_encode, definition=definition), "doc_id long, n_tokens long, ids binary, decoded string"
    )
