"""Toxicity scores from a counterfactually regularised linear classifier.

A logistic model reads which words and word beginnings a text holds.  Besides the labels it
is trained on counterfactuals: each labelled text that mentions a group is paired with the
same text after swapping the group's name for another's, and a change of the score between
the two is penalised.  A neutral mention of a group therefore doesn't raise the score.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.word_table import slices
from basketry.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that count as features; they find inflected forms.
BEGINNINGS = (4, 5)
#: Most labelled texts and features that the model is fitted on, fewest texts with a feature,
#: and how far its toxic texts must be from their expected number (chi-square).
TRAINING_TEXTS, MOST_FEATURES, LEAST_TEXTS, LEAST_APART = 12_000, 3_000, 4, 20
#: Names of groups that are swapped for one another within a row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
PAIR_WEIGHT, RIDGE, STEPS = 1.0, 1e-3, 400


def features_of(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n]]


def swapped(words: set[str]) -> set[str] | None:
    """The words after every group's name gives way to the next of its row; None without one."""
    turn = {a: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, a in enumerate(row)}
    return {turn.get(w, w) for w in words} if words & turn.keys() else None


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """label, features of the text and features of its counterfactual (NULL without one)."""
    for batch in batches:
        words = [set(WORD.findall((t or "").lower())) for t in batch.column(1).to_pylist()]
        listed = lambda ws: None if ws is None else sorted(set(chain.from_iterable(map(features_of, ws))))
        columns = [
            batch.column(0),
            pa.array(map(listed, words), pa.list_(pa.string())),
            pa.array([listed(swapped(w)) for w in words], pa.list_(pa.string())),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["label", "features", "other"])


class _Rows:
    """Sparse 0/1 rows: their products with a weight for each column."""

    def __init__(self, rows: list[list[int]], width: int):
        self.columns = np.array([i for r in rows for i in r], np.int64)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.n, self.width = len(rows), width

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.columns], self.n)

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, r[self.row], self.width)


def fit_weights(
    labels: np.ndarray, texts: list[list[int]], others: list[list[int] | None], width: int, pair_weight: float = PAIR_WEIGHT
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise log loss, ridge and squared counterfactual changes."""
    x = _Rows(texts, width)
    pairs = [(a, b) for a, b in zip(texts, others, strict=True) if b is not None]
    mine, theirs = _Rows([a for a, _ in pairs], width), _Rows([b for _, b in pairs], width)
    w, b = np.zeros(width), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    size, pace = np.full(width + 1, 1e-8), 0.1
    for _ in range(STEPS):  # each weight has a pace of its own, as features differ much in frequency
        miss = 1 / (1 + np.exp(-(x.dot(w) + b))) - labels
        grad = x.back(miss) / x.n + RIDGE * w
        if pairs:
            change = mine.dot(w) - theirs.dot(w)
            grad += pair_weight * (mine.back(change) - theirs.back(change)) / len(pairs)
        both = np.append(grad, miss.mean())
        size += both**2
        step = pace * both / np.sqrt(size)
        w, b = w - step[:-1], b - step[-1]
    return w, b


def train(texts: DataFrame, pair_weight: float = PAIR_WEIGHT) -> tuple[dict[str, float], float]:
    """Weights by feature and the intercept, from ``label`` (0 or 1) and ``text``.

    Fits on at most ``TRAINING_TEXTS`` rows, which the caller has picked, and on the features
    that tell the labels apart best, plus the names of groups.
    """
    schema = "label int, features array<string>, other array<string>"
    rows = texts.select(F.col("label").cast("int"), "text").limit(TRAINING_TEXTS)
    rows = cut_lineage(rows.mapInArrow(_training_features, schema))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    if not n1 or not n0:
        return {}, 20.0 if n1 else -20.0
    ones = F.sum(F.when(F.col("label") == 1, 1).otherwise(0))
    counts = rows.select("label", F.explode("features").alias("f")).groupBy("f").agg(F.count("*").alias("n"), ones.alias("n1"))
    expected = F.col("n") * n1 / (n0 + n1)
    apart = (F.col("n1") - expected) ** 2 / expected
    best = counts.filter((F.col("n") >= LEAST_TEXTS) & (apart >= LEAST_APART)).orderBy(apart.desc(), "f").limit(MOST_FEATURES).select("f").collect()
    groups = {f for term in chain.from_iterable(IDENTITY_TERMS) for f in features_of(term)}
    names = sorted({r["f"] for r in best} | groups)
    known = F.array(*[F.lit(f) for f in names])
    chosen = rows.select("label", F.array_intersect("features", known), F.array_intersect("other", known)).collect()
    number = {f: i for i, f in enumerate(names)}
    index = lambda fs: None if fs is None else [number[f] for f in fs]
    w, b = fit_weights(
        np.array([r[0] for r in chosen], float), [index(r[1]) for r in chosen], [index(r[2]) for r in chosen], len(names), pair_weight
    )
    return {f: float(v) for f, v in zip(names, w, strict=True) if v}, float(b)


class _Hits(dict):
    """For each word its features that have a weight; forgets when it grows large."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = tuple(f for f in features_of(word) if f in self.weights)
        return found


def _scores(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights, intercept = model.value
    hits = _Hits(weights)
    for part in slices(batches):
        words = (set(WORD.findall((t or "").lower())) for t in part.column(1).to_pylist())
        sums = [sum(map(weights.__getitem__, {f for w in ws for f in hits[w]})) for ws in words]
        scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float) + intercept, -50, 50)))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["doc_id", "score"])


def score(docs: DataFrame, model: tuple[dict[str, float], float]) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every row; NULL and empty texts score the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(functools.partial(_scores, model=shared), "doc_id long, score double")


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on the labelled documents that aren't held out and score all.

    Returns doc_id, held_out, score, predicted (1 from ``threshold`` on).  A quarter of the
    documents, by the checksum of their id, is held out for measuring.  The training texts
    are picked by a hash of the id; a document labelled twice counts as toxic if one label
    says so.
    """
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    marked = labels.filter(part != 2).groupBy("doc_id").agg(F.max("toxic").alias("label")).filter("label IS NOT NULL")
    picked = marked.orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(TRAINING_TEXTS)
    model = train(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(part == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
