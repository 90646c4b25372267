"""Find personal data: patterns propose spans, checksums confirm them, context scores them.

A table of kinds holds each pattern with its check, its score and the words that raise
the score when they stand shortly before a span.  Spans that reach the threshold are
reported.  The four base kinds reach it by their check alone; the others need a checksum
or context.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import find_spans, let, once

#: Code points before a span in which context words count, and what they add.
CONTEXT_CHARS, CONTEXT_SCORE, THRESHOLD = 48, 0.5, 0.6


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """True when the digits pass the Luhn check: every second one from the right doubled."""

    def total(d: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            digit = F.substr(d, F.length(d) - i, F.lit(1)).cast("int")
            twice = digit * 2
            return acc + F.when(i % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

        return F.aggregate(F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), add)

    return let(digits(value), total) % 10 == 0


def mod97(value: Column) -> Column:
    """True when an account number's check digits fit: rearranged and read as a number, it leaves 1."""
    compact = F.regexp_replace(value, " ", "")

    def rest(v: Column) -> Column:
        moved = F.split(F.concat(F.substr(v, F.lit(5)), F.substr(v, F.lit(1), F.lit(4))), "")

        def add(acc: Column, c: Column) -> Column:
            code = F.ascii(c)
            return F.when(code >= 65, (acc * 100 + code - 55) % 97).otherwise((acc * 10 + code - 48) % 97)

        return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add)

    return let(compact, rest) == 1


def _between(value: Column, low: int, high: int) -> Column:
    return F.length(digits(value)).between(low, high)


class Kind(NamedTuple):
    """``needs`` is a text without which a document holds no such span: a cheap first test."""

    name: str
    pattern: str
    needs: str
    check: Callable[[Column], Column] | None
    score: float
    context: str


# The patterns never retry inside a run of characters that has already failed, so that
# long runs cost as much time as they are long.  \G is the end of the match before.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        None,
        1.0,
        "",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        lambda v: F.rlike(v, F.lit(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)){3}$")),
        1.0,
        "",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", "", lambda v: _between(v, 16, 19) & luhn(v), 1.0, ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: _between(v, 8, 15), 1.0, ""),
)
#: Characters of an account number by country, so that the text after it is never taken for a part of it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{'|'.join(c.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, c in IBAN_LENGTHS.items())
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])", "", mod97, 0.7, "iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", None, 0.3, "ssn|social security|national id"),
    Kind("local_phone", r"(?<![0-9+()-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])", "-", None, 0.3, "phone|call|tel|mobile|fax"),
)


def _of_kind(text: Column, kind: Kind) -> Column:
    """array<struct<kind, start, end, score>> of one kind, in order."""

    def scored(s: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
            near = F.substr(text, first + 1, s["start"] - first)
            score += F.when(F.rlike(near, F.lit(rf"(?i)(?<!\p{{L}})(?:{kind.context})(?!\p{{L}})")), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    found = find_spans(text, kind.pattern)
    if kind.check:
        found = F.filter(found, lambda s: kind.check(s["value"]))
    found = F.filter(F.transform(found, scored), lambda s: s["score"] >= THRESHOLD)
    if kind.needs:
        none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
        found = F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none)
    return found


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``more_spans``: array<struct<kind, start, end, score>>.

    Offsets count code points, ``end`` is exclusive.  Spans are in the order of the kinds,
    then of their start.  The further kinds leave out what lies in a base span.  NULL and
    empty texts have no spans; columns of ``docs`` with these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    plain = docs.drop("base_spans", "more_spans")
    base = once(plain.withColumn("base_spans", F.concat(*[_of_kind(t, k) for k in BASE_KINDS])), ["base_spans"])
    more = F.filter(
        F.concat(*[_of_kind(t, k) for k in MORE_KINDS]),
        lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    return once(base.withColumn("more_spans", more), ["more_spans"])


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
