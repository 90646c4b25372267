"""Column expressions shared by the text operators.

Everything here is a Spark SQL expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; NULL counts as an empty text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; NULL counts as an empty text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as array<struct<start, end, value>>.

    Offsets count code points, ``end`` is exclusive.  The pattern must not match
    the empty string.  The text between matches gives the offsets, and it is only
    cut out of texts that have a match.
    """

    def located(matches: Column) -> Column:
        def placed(gaps: Column) -> Column:
            step = F.transform(
                matches,
                lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("len"), m.alias("value")),
            )
            zero = F.struct(F.lit(0).alias("at"), _no_spans().alias("out"))
            return F.aggregate(
                step,
                zero,
                lambda acc, s: F.struct(
                    (acc["at"] + s["gap"] + s["len"]).alias("at"),
                    F.array_append(
                        acc["out"],
                        F.struct(
                            (acc["at"] + s["gap"]).alias("start"),
                            (acc["at"] + s["gap"] + s["len"]).alias("end"),
                            s["value"].alias("value"),
                        ),
                    ).alias("out"),
                ),
                lambda acc: acc["out"],
            )

        return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), placed)).otherwise(_no_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")


def once(df, columns: list[str]):
    """Compute the named columns exactly once per row, whatever reads them later.

    The optimizer copies an expression into every place that uses it.  Passing the
    columns through a one-element generator keeps a costly one from being copied.
    """
    packed = F.array(F.struct(*columns))
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(packed))
