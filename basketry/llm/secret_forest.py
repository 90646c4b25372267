"""Scan texts for secrets; a random forest removes the false positives.

Patterns propose long tokens and values assigned to credential names.  Each finding is
described by its length, character transitions, dictionary coverage, path parts and
neighbouring words, and a random forest trained from labelled findings decides.  The
fitted trees become one Spark expression, so that texts are scanned and redacted in a
single projection, without a shuffle.

Labels come from reviewed findings if there are any (a column ``label`` of 0 and 1), else
from ``rule_labels``, which judges only findings that are clear from their form and
surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import find_spans, let, once
from basketry.session import cut_lineage

#: A token this long is a finding wherever it stands; shorter ones need a credential's name before them.
LONG = 20
TOKEN = rf"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{{{LONG},}}+={{0,2}}+"
NAMES = r"password|passwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer"
#: A quoted value ends at its closing quote, another one at white space or where a list or markup goes on.
QUOTED = r"\"(?:[^\"\\\r\n]|\\.){8,}+(?=\")|'(?:[^'\\\r\n]|\\.){8,}+(?=')"
BEFORE_VALUE = rf"(?i)(?:{NAMES})[\"']?\s{{0,3}}[:=]\s{{0,3}}"
ASSIGNED = rf"{BEFORE_VALUE}(?:{QUOTED}|[\"']?[^\s\"',;<>]{{8,}}+)"
#: Formats that issuers document: keys, signed web tokens and webhook addresses that hold a key.
ISSUED = r"(?<![A-Za-z0-9])(?:" + "|".join([
    r"AKIA[0-9A-Z]{16}", r"gh[pousr]_[A-Za-z0-9]{36}", r"sk_live_[A-Za-z0-9]{16,}+", r"xox[abprs]-[A-Za-z0-9-]{10,}+", r"AIza[A-Za-z0-9_-]{35}",
    r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+",
    r"hooks\.slack\.com/(?:services|workflows|triggers)/[A-Za-z0-9]++/[A-Za-z0-9]++/[A-Za-z0-9/]{16,}+",
    r"discord(?:app)?\.com/api/(?:v[0-9]++/)?webhooks/[0-9]++/[A-Za-z0-9_-]{20,}+",
    r"IncomingWebhook/[0-9a-f]{32}/[0-9a-f-]{36}",
]) + r")(?![A-Za-z0-9])"
#: Changes of character kind that words, camel case and version numbers rarely have; random values have several.
JUMBLE, JUMBLED = r"[0-9][A-Za-z]|[a-z][A-Z](?:[A-Z0-9]|[a-z](?![a-z]))", 2
# Parts that ordinary words of several languages are made of.
DICTIONARY = (
    "the and ing tion ment that with from have this ness able over under test name user data file "
    "heit keit lich ung sch ein der die und ver ber que les ent eau eux elle oir ai ci mente cion ado os as es er en an in on re st th"
).split()
NEIGHBOUR_CHARS = 40
FEATURES = [
    "chars", "digit_share", "upper_share", "turns_per_char", "distinct_share", "dictionary_share",
    "jumbles", "path_parts", "near_name", "near_hash", "assigned",
]
#: At most so many labelled findings of either label train the forest.
TRAINING_ROWS, TREES, DEPTH = 5_000, 20, 5
MASK = "[SECRET]"


def describe(text: Column, s: Column) -> Column:
    """A span (start, end, value) of a text with its measures."""
    v, n = s["value"], F.greatest(F.length(s["value"]), F.lit(1))
    first = F.greatest(s["start"] - NEIGHBOUR_CHARS, F.lit(0))
    count = lambda pattern: F.regexp_count(v, F.lit(pattern)).cast("double")
    flag = lambda near, pattern: F.rlike(near, F.lit(pattern)).cast("double")
    return let(
        F.substr(text, first + 1, s["start"] - first),
        lambda near: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            v.alias("value"),
            F.xxhash64(v).alias("value_hash"),
            F.rlike(v, F.lit(ISSUED)).alias("issued"),
            n.cast("double").alias("chars"),
            (count("[0-9]") / n).alias("digit_share"),
            (count("[A-Z]") / n).alias("upper_share"),
            (count("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") / n).alias("turns_per_char"),
            (F.size(F.array_distinct(F.split(F.lower(v), ""))) / n).alias("distinct_share"),
            (1 - F.length(F.regexp_replace(v, "(?i)" + "|".join(DICTIONARY), "")) / n).alias("dictionary_share"),
            count(JUMBLE).alias("jumbles"),
            F.when(count(JUMBLE) < JUMBLED, count("[/.][A-Za-z]")).otherwise(0.0).alias("path_parts"),
            flag(near, rf"(?i)(?:{NAMES})").alias("near_name"),
            flag(near, r"(?i)(?:commit|sha|md5|hash|digest|checksum|uuid|revision|version)").alias("near_hash"),
            flag(near, r"[:=]\s{0,3}[\"']?$").alias("assigned"),
        ),
    )


def find_candidates(text: Column) -> Column:
    """Findings of a text in order: array of start, end, value, its hash, issued and the features."""
    long = find_spans(text, TOKEN)
    assigned = F.transform(
        find_spans(text, ASSIGNED),
        lambda s: let(
            F.regexp_replace(s["value"], rf"^{BEFORE_VALUE}[\"']?", ""),
            lambda v: F.struct((s["end"] - F.length(v)).alias("start"), s["end"].alias("end"), v.alias("value")),
        ),
    )

    def merged(spans: Column) -> Column:
        # A long token inside an assigned value is only a part of the secret.
        free = F.filter(spans["long"], lambda s: ~F.exists(spans["assigned"], lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
        return F.array_sort(F.concat(spans["assigned"], free))

    both = let(F.struct(long.alias("long"), assigned.alias("assigned")), merged)
    return F.transform(both, lambda s: describe(text, s))


def findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per finding: doc_id, start, end, value, its hash, issued and the features.

    Offsets count code points, ``end`` is exclusive.  NULL and empty texts have none.
    """
    found = docs.select("doc_id", find_candidates(F.coalesce(F.col(text), F.lit(""))).alias("_found"))
    return found.select("doc_id", F.inline("_found"))


def clear_label(feature: Callable[[str], Column]) -> Column:
    """1 for issued formats and random values given to a credential's name, 0 for plain words,
    paths made of words and hashes named as such, NULL for everything unclear."""
    jumbled = feature("jumbles") >= JUMBLED
    random = ((feature("digit_share") > 0.1) | jumbled) & (feature("dictionary_share") < 0.3)
    named = (feature("near_name") == 1) & (feature("assigned") == 1)
    plain = (feature("digit_share") == 0) & ~jumbled & ~named
    harmless = plain | ((feature("near_name") == 0) & ((feature("path_parts") >= 2) | (feature("near_hash") == 1)))
    return F.when(feature("issued") | (named & random), 1).when(harmless, 0)


def rule_labels(found: DataFrame) -> DataFrame:
    """Add ``label``, which is NULL for findings that are not clear by rule."""
    return found.withColumn("label", clear_label(F.col))


def fit_forest(labelled: DataFrame, seed: int = 11) -> list | None:
    """Trees from labelled findings, as nested (feature, threshold, left, right) or a leaf's vote.

    Trains on at most ``TRAINING_ROWS`` findings of each label, picked by hash.  Without
    findings of both labels there is nothing to tell apart, and the result is None.
    """
    order = F.xxhash64(F.lit(seed), "value_hash", "doc_id", "start")
    rows = [labelled.filter(F.col("label") == x).orderBy(order, "value_hash", "start").limit(TRAINING_ROWS) for x in (0, 1)]
    rows = cut_lineage(rows[0].unionByName(rows[1]).select("label", *FEATURES)).coalesce(1)
    if len(rows.groupBy("label").count().collect()) < 2:
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, labelCol="label", featuresCol="_x")
    model = forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="_x").transform(rows))
    return _trees(model.toDebugString)


def _trees(described: str) -> list:
    """Read the trees from the model's description, which names each split and leaf in order."""
    lines = iter([x.strip() for x in described.splitlines() if re.match(r"\s+(If|Else|Predict)", x)])

    def node():
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = node()
        next(lines)  # the Else of this split
        return FEATURES[int(feature)], float(threshold), left, node()

    return [node() for _ in range(described.count("Tree "))]


def vote(trees: list | None, feature: Callable[[str], Column]) -> Column:
    """Share of trees that call a finding a secret; an issued format is one for certain.

    Without trees the rules judge, and what they leave unclear counts as a secret when a
    credential's name stands before it.
    """
    if trees is None:
        return F.coalesce(clear_label(feature).cast("double"), feature("near_name"))

    def walk(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        name, threshold, left, right = node
        return F.when(feature(name) <= threshold, walk(left)).otherwise(walk(right))

    total = F.lit(0.0)
    for tree in trees:
        total += walk(tree)
    return F.when(feature("issued"), 1.0).otherwise(total / len(trees))


def scan(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text") -> DataFrame:
    """One row per finding: doc_id, start, end, chars, score, is_secret (score of 0.5 or more).

    ``labelled`` are reviewed findings with a ``label``; by default the clear findings of
    ``docs`` are labelled by rule.  Repeated rows give their findings again.
    """
    found = cut_lineage(findings(docs, text).drop("value"))  # no secret is written
    trees = fit_forest(labelled if labelled is not None else rule_labels(found))
    scored = found.withColumn("score", vote(trees, F.col))
    return scored.select("doc_id", "start", "end", F.col("chars").cast("int"), "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every confirmed secret in the text replaced by ``MASK``; no row is lost."""
    if labelled is None:
        labelled = rule_labels(findings(docs, text))
    trees = fit_forest(cut_lineage(labelled.drop("value")))
    secrets = F.filter(
        find_candidates(F.coalesce(F.col(text), F.lit(""))), lambda s: vote(trees, lambda name: s[name]) >= 0.5
    )
    marked = once(docs.withColumn("_secrets", F.transform(secrets, lambda s: F.struct(s["start"], s["end"]))), ["_secrets"])
    s = F.col("_secrets")
    kept_end = lambda i: F.coalesce(F.get(s, i - 1)["end"], F.lit(0))
    parts = F.transform(s, lambda x, i: F.concat(F.substr(text, kept_end(i) + 1, x["start"] - kept_end(i)), F.lit(MASK)))
    tail = F.substr(text, F.element_at(s, -1)["end"] + 1)
    clean = F.when(F.size(s) > 0, F.concat(F.array_join(parts, ""), tail)).otherwise(F.col(text))
    return marked.withColumn(text, clean).select(*docs.columns)
