"""Small document tables for the operator tests."""

from __future__ import annotations

DOCS = "doc_id long, text string, source string, n_words string, start int"

# Made up for the tests: NULLs, an empty text, repeated rows, a very long word, and columns
# whose names the operators also use.
ODD_TEXTS = [None, "", " \n\t ", "one", "the the the the", "x" * 20_000, "é ß 𝒳\n\nsame line\nsame line", "same words here " * 40]


def odd_documents(spark):
    rows = [(i, t, "a" if i % 3 else None, "clash", -1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id", "b", None, None)], DOCS)
