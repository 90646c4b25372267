"""Encode texts word by word, each distinct word once.

Tokenizers whose pieces never cross a word boundary give a text the ids of its words in a
row.  Workers keep the table between batches and tasks, up to a bounded number of words.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words that a worker remembers and their bytes, uses that keep a word when they are
#: too many, and bytes of text encoded at a time.
KEPT_WORDS, KEPT_BYTES, KEEPING_USES, SLICE_BYTES = 300_000, 64 << 20, 3, 4_000_000
#: Letters below this code point can be looked up one by one.
PLAIN_LETTERS = 0x250


class PlainLetters:
    """Words that need no splitting: runs of letters, with or without one mark behind them.

    ``split`` gives the pieces of a text in the characters of a vocabulary.  It is asked once
    for every letter and mark; if it doesn't keep a run of letters whole, no word is plain.
    """

    def __init__(self, split: Callable[[str], list[str]]):
        alone = {chr(c): split(chr(c)) for c in range(PLAIN_LETTERS) if chr(c).isalpha()}
        letters = {c: p[0] for c, p in alone.items() if len(p) == 1}
        if split("".join(letters)) != ["".join(letters.values())]:
            letters = {}
        self.letters, self.written = set(letters), str.maketrans(letters)
        self.marks = {m for m in string.punctuation if letters and split("z" + m) == [*split("z"), *split(m)]}

    def pieces(self, word: str) -> list[str] | None:
        """Pieces of a plain word, None for any other."""
        if self.letters.issuperset(word):
            return [word.translate(self.written)] if word else []
        if word[-1] in self.marks and len(word) > 1 and self.letters.issuperset(word[:-1]):
            return [word[:-1].translate(self.written), word[-1]]
        return None


class _Index(dict):
    """Numbers words as they are first met and lists the new ones."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTable:
    """Numbers the words of texts; ``encode`` gives the ids of each of a list of new words."""

    def __init__(self, encode: Callable[[list], Iterable], kept_words: int = KEPT_WORDS):
        self.encode, self.kept_words = encode, kept_words
        self._clear()

    def _clear(self) -> None:
        self.index, self.bytes = _Index(), 0
        self.ids = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int32)
        self.uses = np.empty(0, np.int64)

    def _forget(self) -> None:
        """Keep only the words that were used often."""
        words, often = list(self.index), np.flatnonzero(self.uses >= KEEPING_USES)
        if len(often) > self.kept_words // 2:
            return self._clear()
        self.ids = spread(self.ids, self.starts, self.lengths, often)
        self.lengths, self.uses = self.lengths[often], self.uses[often]
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.index = _Index()
        self.index.update((words[i], n) for n, i in enumerate(often.tolist()))
        self.bytes = sum(map(len, self.index))
        if self.bytes > KEPT_BYTES // 2:
            self._clear()

    def number(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words of texts given as lists of words, and the words of each text."""
        if len(self.index) > self.kept_words or self.bytes > KEPT_BYTES:
            self._forget()
        n_words = np.array([len(t) for t in texts], np.int64)
        numbers = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int32, int(n_words.sum()))
        if self.index.new:
            self.bytes += sum(map(len, self.index.new))
            new = [list(x) for x in self.encode(self.index.new)]
            lengths = np.array([len(x) for x in new], np.int32)
            starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
            self.starts = np.concatenate([self.starts, starts])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(new)), np.int32)])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
            self.index.new = []
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        return numbers, n_words

    def __call__(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        numbers, n_words = self.number(texts)
        return spread(self.ids, self.starts, self.lengths, numbers), per_text(self.lengths[numbers], n_words)


def spread(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` that ``numbers`` name, in a row."""
    sizes = lengths[numbers]
    ends = np.cumsum(sizes, dtype=np.int32)
    shift = starts[numbers].astype(np.int32) - ends + sizes
    at = np.repeat(shift, sizes)
    at += np.arange(len(at), dtype=np.int32)
    return pool[at]


def per_text(sizes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Sum of the words' sizes for each text."""
    return np.diff(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[np.concatenate([[0], np.cumsum(n_words)])])


def slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a slice stay below ``SLICE_BYTES`` where rows allow."""
    for batch in batches:
        sizes = np.array(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
