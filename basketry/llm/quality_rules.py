"""Quality rules: a table of thresholds compiled into one Spark projection.

``measure`` counts words, symbols, lines, stop words and repetitions of each text
and ``apply_rules`` compares the ratios with the table.  A text is kept when every
rule holds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import let, once, words_of

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be this by from at or "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine "
    "la le de les et un une du en est que pour qui dans par sur "
    "el los las y se del con su para al lo"
).split()


class Rule(NamedTuple):
    """``value`` is a SQL expression over the measures; NULL bounds are open."""

    name: str
    value: str
    low: float | None
    high: float | None


BASE_RULES = (
    Rule("n_words", "n_words", 50, None),
    Rule("repeated_word_share", "n_repeat_words / n_words", None, 0.5),
)
METHOD_RULES = (
    Rule("mean_word_length", "word_chars / n_words", 2, 15),
    Rule("symbols_per_word", "n_symbols / n_words", None, 0.1),
    Rule("stop_word_share", "n_stop_words / n_words", 0.01, None),
    Rule("repeated_line_share", "n_dup_lines / n_lines", None, 0.5),
)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are compared by hash.  Only texts with a repeated hash are looked at again:
    sorting pairs of hash and position brings equal windows together, whatever the length.
    """
    n = F.size(words)
    hashes = F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        ),
    ).otherwise(F.expr("cast(array() as array<bigint>)"))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda v, i: F.struct(v.alias("hash"), i.alias("at"))))

        def twins(p: Column) -> Column:
            same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
            found = F.filter(p, lambda v, i: same(v, F.get(p, i - 1)) | same(v, F.get(p, i + 1)))
            return let(
                F.sort_array(F.transform(found, lambda v: v["at"])),
                lambda a: F.aggregate(
                    F.transform(a, lambda v, i: F.least(F.lit(3), F.coalesce(F.get(a, i + 1) - v, F.lit(3)))),
                    F.lit(0).cast("long"),
                    lambda s, v: s + v,
                ),
            )

        return let(placed, twins)

    return let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long"))
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts named in ``MEASURES`` to every row; a NULL text counts as empty.

    Words are runs without ASCII white space.  A line counts as repeated when an
    earlier line with a word is equal to it.  Columns of ``docs`` with these names
    are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    stop = r"(?<![^\x20\x09-\x0D])(?i:" + "|".join(STOP_WORDS) + r")(?![\p{L}\p{N}])"
    counts = let(
        words_of(t),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    lines = let(
        F.filter(F.split(t, "\n", -1), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))),
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    rest = docs.drop(*[m for m in MEASURES if m != text])
    counted = once(rest.withColumns({"_words": counts, "_lines": lines}), ["_words", "_lines"])
    return counted.select(
        *rest.columns,
        "_words.*",
        "_lines.*",
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(t, F.lit(stop)).cast("long").alias("n_stop_words"),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """True when every rule of the table holds; a ratio without a denominator holds."""
    parts = []
    for r in rules:
        value = r.value
        if "/" in value:
            top, bottom = (x.strip() for x in value.split("/"))
            value = f"{top} / nullif({bottom}, 0)"
        if r.low is not None:
            parts.append(f"coalesce({value} >= {r.low}, true)")
        if r.high is not None:
            parts.append(f"coalesce({value} <= {r.high}, true)")
    return F.expr(" AND ".join(parts) if parts else "true")


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = METHOD_RULES) -> DataFrame:
    """Measures of every row, ``base_failed`` and the verdict ``kept``.

    Texts that are NULL or without words fail the length rule.  Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    judged = measure(docs, text).withColumn("base_failed", ~passes(BASE_RULES))
    return judged.withColumn("kept", ~F.col("base_failed") & passes(rules))
