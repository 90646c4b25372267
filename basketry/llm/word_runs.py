"""Periodic runs of words: stretches that repeat one passage at least four times in a row.

A run is a stretch with smallest period ``q`` (words ``q`` apart are equal) that holds at least
four periods and six words, and that no neighbouring word extends.

Periods are searched by octave.  For the periods ``P`` to ``2P - 1`` every document is cut into
overlapping tiles with a border at every ``P``-th word.  At each border the Z-function, the
number of words from there on that equal those ``q`` words later, tells forwards and backwards
how far period ``q`` holds.  A tile sees no further than its own words, so it finds fragments
of runs.  These are shuffled by document and period, and touching ones are stitched together.

Only shifts whose next ``2P`` words agree can belong to a run, as any run covers such a border.
Hashes of ``2P`` words find them for all borders at once; words decide.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.word_table import slices

#: A run has at least this many periods and words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words that a tile of short periods covers, and cells compared at a time.
TILE_WORDS, CELLS = 4096, 2_000_000

FRAGMENTS = "doc_id long, text_hash long, period long, start long, end long"
RUN = "struct<start: bigint, period: bigint, length: bigint>"


def _number_words(texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """Equal words get equal numbers; a number of its own stands before, between and after texts.

    Also returns the place of each text's first word.
    """
    index = defaultdict(count().__next__)
    n_words = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(n_words + 1) - n_words
    words = np.empty(int(n_words.sum()) + len(texts) + 1, np.int64)
    borders = np.concatenate([[0], begins + n_words])
    is_word = np.ones(len(words), bool)
    is_word[borders] = False
    words[is_word] = np.fromiter(map(index.__getitem__, chain.from_iterable(texts)), np.int64, int(n_words.sum()))
    words[borders] = -1 - np.arange(len(borders))
    return words, begins


def _mixed(x: np.ndarray, octave: int) -> np.ndarray:
    """A hash of each number that differs from octave to octave, so that order counts."""
    x = x + np.uint64(octave * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _z_values(words: np.ndarray, border: np.ndarray, period: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and from each border equal those one period later, within its tile."""
    reach = np.arange(-octave, 3 * octave)
    at = border[:, None] + reach
    same = words.take(at, mode="clip") == words.take(at + period[:, None], mode="clip")
    ahead, behind = same[:, octave:], same[:, octave - 1 :: -1]
    first_break = lambda x: np.where(x.all(1), x.shape[1], x.argmin(1))
    return first_break(behind), first_break(ahead)


def _twice_a_half(words: np.ndarray, border: np.ndarray, period: np.ndarray, octave: int) -> np.ndarray:
    """Whether the period from each border is one passage of half its length, twice."""
    at, half = border[:, None] + np.arange(octave), period[:, None] // 2
    same = words.take(at, mode="clip") == words.take(at + half, mode="clip")
    return (period % 2 == 0) & (same | (np.arange(octave) >= half)).all(1)


def find_fragments(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Period, start and end of places where ``words`` equal those one period later, by octave.

    ``longest`` is the length of the longest text in ``words``.  Fragments that touch within
    a tile are joined.  No period found is a multiple of a smaller one: if several shifts of an
    octave agree at a border, their common divisor is a period too, and if one alone does, only
    its half can be.
    """
    hashes = _mixed(words.astype(np.uint64), 0)  # of the next P words
    octave = 1
    while LEAST_PERIODS * octave <= longest:
        later = hashes[octave:]
        hashes = _mixed(hashes[: len(later)], octave) + later
        rows = np.pad(hashes, (0, -len(hashes) % octave)).reshape(-1, octave)
        # Border r*P against the shifts P to 2P - 1, which are the next P places.
        agree = rows[1:] == rows[:-1, :1]
        alone = np.flatnonzero(agree.sum(1) == 1)
        border, period = alone * octave, octave + agree[alone].argmax(1)
        step, found = max(1, CELLS // (4 * octave)), []
        for i in range(0, len(border), step):
            b, q = border[i : i + step], period[i : i + step]
            behind, ahead = _z_values(words, b, q, octave)
            real = (ahead >= 2 * octave) & ~_twice_a_half(words, b, q, octave)
            found.append([x[real] for x in (b, q, behind, ahead)])
        if found:
            yield _join_in_tiles(*map(np.concatenate, zip(*found)), tile=max(TILE_WORDS, octave))
        octave *= 2


def _join_in_tiles(border, period, behind, ahead, tile: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((border, period))
    border, period = border[order], period[order]
    start, end = border - behind[order], border + ahead[order]
    if len(order) == 0:
        return period, start, end
    new = (np.diff(period) > 0) | (start[1:] > end[:-1]) | (np.diff(border // tile) > 0)
    first = np.flatnonzero(np.concatenate([[True], new]))
    return period[first], start[first], np.maximum.reduceat(end, first)


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        texts = [(t.as_py() or b"").split() for t in part.column(1).cast(pa.binary())]
        words, begins = _number_words(texts)
        for period, start, end in find_fragments(words, max(map(len, texts), default=0)):
            text = np.searchsorted(begins, start, "right") - 1
            rows = [part.column(0).take(pa.array(text)), part.column(2).take(pa.array(text))]
            numbers = [pa.array(x, pa.int64()) for x in (period, start - begins[text], end - begins[text])]
            yield pa.RecordBatch.from_arrays([*rows, *numbers], names=["doc_id", "text_hash", "period", "start", "end"])


def stitch(fragments: DataFrame) -> DataFrame:
    """Runs of each text from its fragments: doc_id, text_hash, runs ordered by start and period."""
    text = ["doc_id", "text_hash"]
    earlier = Window.partitionBy(*text, "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*text, "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    whole = (
        fragments.withColumn("_opens", opens.cast("long"))
        .withColumn("_run", F.sum("_opens").over(so_far))
        .groupBy(*text, "period", "_run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    )
    long_enough = whole.filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    runs = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return long_enough.groupBy(*text).agg(runs.alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        collapsed = []
        for text, runs in zip(part.column(1).cast(pa.binary()), part.column(2).to_pylist(), strict=True):
            words = (text.as_py() or b"").split()
            if runs:
                keep = np.ones(len(words), bool)
                for r in runs:
                    keep[r["start"] + r["period"] : r["start"] + r["length"]] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            collapsed.append(b" ".join(words))
        columns = [part.column(0), part.column(2), pa.array(collapsed, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, runs, collapsed.

    ``runs`` lists start, period and length of each run in words, in this order; ``collapsed`` is the text
    with one space between words, in which each run keeps its first period only.  A NULL
    text counts as empty and has no runs.  Repeated rows each get their runs, also where one
    doc_id has several texts or is NULL; further columns are ignored.  Texts are searched
    whole; time and memory grow in proportion to a text's length, times its octaves.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    runs = stitch(rows.mapInArrow(_fragments, FRAGMENTS))
    same = rows["doc_id"].eqNullSafe(runs["doc_id"]) & (rows["text_hash"] == runs["text_hash"])
    joined = rows.join(runs, same, "left").select(rows["doc_id"], "text", F.coalesce("runs", F.array()).alias("runs"))
    return joined.mapInArrow(_collapse, f"doc_id long, runs array<{RUN}>, collapsed string")


def longest(runs: Column) -> Column:
    """The longest run, of equally long ones the first; NULL if there is none."""
    order = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))
    best = F.array_max(F.transform(runs, order))
    return F.struct((-best["before"]).alias("start"), best["length"].alias("length"), (-best["less"]).alias("period"))


def listed(runs: Column) -> Column:
    """Each run as ``start,length,period`` and a line break."""
    comma = F.lit(",")
    return F.array_join(F.transform(runs, lambda r: F.concat(r["start"], comma, r["length"], comma, r["period"], F.lit("\n"))), "")
