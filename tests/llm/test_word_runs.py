"""Periodic runs against a brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import word_runs
from tests.llm.rows import odd_documents


def runs_by_brute_force(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def collapsed_by_brute_force(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, q, n in runs))


def periodic_texts(n):
    """Made up for the test: random words, some passages repeated with small changes."""
    rng = random.Random(4)
    for _ in range(n):
        words = [rng.choice("abc") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = [rng.choice("abcdef") for _ in range(rng.choice([1, 2, 3, 5, 8, 16, 31, 32, 33]))]
            words += passage * rng.randrange(2, 9) + passage[: rng.randrange(len(passage))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "z"
        yield " ".join(words)


@pytest.mark.parametrize("tile_words", [4096, 8])
def test_runs_equal_brute_force(spark, monkeypatch, tile_words):
    texts = [*periodic_texts(300), "a " * 700, "a b " * 500 + "c", "x y z w " * 3]
    tables = []
    monkeypatch.setattr(word_runs, "TILE_WORDS", tile_words)
    words, begins = word_runs._number_words([t.split() for t in texts])
    for period, start, end in word_runs.find_fragments(words, max(len(t.split()) for t in texts)):
        at = np.searchsorted(begins, start, "right") - 1
        tables += zip(at.tolist(), [0] * len(at), period.tolist(), (start - begins[at]).tolist(), (end - begins[at]).tolist(), strict=True)
    random.Random(1).shuffle(tables)
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in word_runs.stitch(spark.createDataFrame(tables, word_runs.FRAGMENTS)).collect()}
    for i, text in enumerate(texts):
        assert runs.get(i, []) == runs_by_brute_force(text.split()), text


def test_collapsed_texts(spark):
    odd = odd_documents(spark)
    rows = [(100 + i, t) for i, t in enumerate(periodic_texts(60))]
    # One id with two texts, and the same row twice.
    rows += [(1, "a b " * 9), rows[0], (None, "c " * 30), (7, "long " + "p q r " * 60_000)]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("runs", F.lit(1))
    key = lambda r: (r[0] is None, r[0] or 0, repr(r[1:]))
    want = []
    for i, text in docs.select("doc_id", "text").collect():
        # Breaks other than ASCII white space stay inside words.
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_brute_force(words) if len(words) < 1000 else [(1, 3, len(words) - 1)]
        kept = collapsed_by_brute_force(words, runs) if len(words) < 1000 else "long p q r"
        want.append((i, runs, kept))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in word_runs.collapse_runs(docs).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_longest_run_and_list(spark):
    rows = [([(5, 2, 8), (1, 1, 9), (0, 2, 9)],), ([],)]
    df = spark.createDataFrame(rows, f"runs array<{word_runs.RUN}>")
    got = df.select(word_runs.longest(F.col("runs")).alias("b"), word_runs.listed(F.col("runs")).alias("l")).collect()
    assert tuple(got[0].b) == (0, 9, 2) and got[0].l == "5,8,2\n1,9,1\n0,9,2\n"
    assert tuple(got[1].b) == (None, None, None) and got[1].l == ""


def test_no_documents(spark):
    assert word_runs.collapse_runs(odd_documents(spark).limit(0)).count() == 0
