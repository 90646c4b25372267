"""Judge found values by what reviewers said about others.

A finding is described by its form, the words before it, the words of its path and those in
the value itself.  A logistic regression learns from the latest verdicts which of these speak
for a live secret; no list or rule of secrets is involved.

Findings are dealt to folds by a hash of their value, and each fold is scored by a model of
the other folds.  So neither a finding's own review nor one of the same value affects its score.
Values are read when they are described; only hashes and measures of them are written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.secret_forest import FEATURES, describe
from basketry.session import cut_lineage

FOLDS, WORD_BUCKETS, WORDS_BEFORE = 5, 1 << 13, 3
#: Text before a value that is looked at.
NEAR_CHARS = 80


def latest_labels(reviews: DataFrame) -> DataFrame:
    """The last verdict on each finding: finding_id and label, NULL where it is neither 1 nor 0.

    Of verdicts given at the same time the larger counts.
    """
    latest = F.max(F.struct("reviewed_at", "is_secret"))["is_secret"]
    last = reviews.filter("finding_id is not null").groupBy("finding_id").agg(latest.alias("label"))
    return last.select("finding_id", F.when(F.col("label").isin(0, 1), F.col("label")).cast("int").alias("label"))


def _words(name: str, text: Column, last: int | None = None) -> Column:
    """The words of a text, marked with where they stand."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    if last:
        words = F.slice(words, F.greatest(F.size(words) - last + 1, F.lit(1)), last)
    return F.transform(words, lambda w: F.concat(F.lit(f"{name} "), w))


def measured(found: DataFrame, label: DataFrame) -> DataFrame:
    """Each finding with its label, place and measures: doc_id is its finding_id.

    A value that its line doesn't hold counts as the whole line.
    """
    value = F.coalesce("found_value", F.lit(""))
    inside = F.position(value, F.coalesce("line_text", F.lit("")))
    line, start = F.when(inside > 0, F.coalesce("line_text", value)).otherwise(value), F.greatest(inside - 1, F.lit(0))
    span = F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
    before = F.substr(line, F.greatest(start - NEAR_CHARS, F.lit(0)) + 1, F.least(start, F.lit(NEAR_CHARS)))
    path, before = _words("path", F.coalesce("file_path", F.lit(""))), _words("before", before, WORDS_BEFORE)
    # The kinds of characters in the value, and its length to the power of two.
    kinds = [F.rlike(value, F.lit(k)).cast("int").cast("string") for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]", "[g-z]{4}")]
    form = F.concat_ws("", F.lit("form "), *kinds, F.length(F.bin(F.length(value))).cast("string"))
    folder = F.concat(F.lit("in "), F.coalesce(F.get(path, 0), F.lit("")))
    # A name, a folder or a form means more together with the others.
    pairs = F.transform(before, lambda w: F.concat_ws("|", w, form))
    together = F.concat(pairs, F.transform(F.concat(before, pairs), lambda w: F.concat_ws("|", w, folder)))
    words = F.concat(path, before, _words("value", value), together, F.array(form, F.concat_ws("|", form, folder)))
    rows = found.join(label, "finding_id", "left").withColumn("_words", words)
    hashed = HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="_words", outputCol="words").transform(rows)
    return hashed.select(F.col("finding_id").alias("doc_id"), "label", "words", F.inline(F.array(describe(line, span)))).drop("value")


def score_findings(found: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per row of ``found``: finding_id, label and score, the chance that its value is a live secret.

    ``found`` has finding_id, file_path, line_text and found_value, any of them NULL;
    ``reviews`` has finding_id, is_secret and reviewed_at.  Where the other folds have no
    label, the score is NULL.  Repeated findings are scored each; further columns are ignored.
    """
    rows = measured(found.select("finding_id", "file_path", "line_text", "found_value"), latest_labels(reviews))
    rows = rows.fillna(0.0, FEATURES).withColumn("fold", F.pmod("value_hash", F.lit(FOLDS)))
    rows = VectorAssembler(inputCols=[*FEATURES, "words"], outputCol="features").transform(rows)
    rows = cut_lineage(rows.select("doc_id", "label", "fold", "features"))
    taught = {r["fold"] for r in rows.filter("label is not null").select("fold").distinct().collect()}

    def scored(fold: int) -> DataFrame:
        own = rows.filter(F.col("fold") == fold)
        if not taught - {fold}:
            return own.select("doc_id", "label", F.lit(None).cast("double").alias("score"))
        others = rows.filter((F.col("fold") != fold) & F.col("label").isNotNull())
        model = LogisticRegression(regParam=0.01, maxIter=30).fit(others)
        return model.transform(own).select("doc_id", "label", vector_to_array("probability")[1].alias("score"))

    with ThreadPoolExecutor(FOLDS) as pool:  # the fits are independent chains of small jobs
        parts = list(pool.map(scored, range(FOLDS)))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("doc_id", "finding_id")
