"""Jobs for samples, splits, class weights, noise and the evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import gaussian
from basketry.operators import datasets as ds
from basketry.operators import metrics as mt
from basketry.operators import profile as pf
from basketry.operators import sampling as sp
from basketry.plans.context import StudyData
from basketry.session import cut_lineage

LABEL = ds.REORDER_LABEL
PAIR = ["user_id", "product_id"]
LINE = ["order_id", "product_id", "add_to_cart_order"]


def _drawn(rows: DataFrame, draw: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A small sample of ``rows``, which are stored for the passes of the draw and then freed."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cut_lineage(draw(rows))
    finally:
        rows.unpersist()


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    clean = StudyData(spark, data_dir).clean.select(*LINE, "days_since_prior_order", "order_number")
    return _drawn(clean, lambda rows: sp.sample_rows(rows, n, seed, LINE))


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return s.reorder_split.select(*PAIR, LABEL)


def balanced_sample(spark: SparkSession, data_dir: str, n_total: int = 8000) -> DataFrame:
    labelled = StudyData(spark, data_dir).reorder.select(*PAIR, LABEL)
    return _drawn(labelled, lambda rows: sp.balanced_sample(rows, LABEL, PAIR, n_total, 42).select(*PAIR, LABEL))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).next_split.select("user_id", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).reorder_split.select(*PAIR, LABEL, "split")


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).next_holdout.select("user_id", "split")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    base = StudyData(spark, data_dir).next_order.persist(StorageLevel.MEMORY_AND_DISK)
    return sp.kfold_assign(base.select("user_id"), "user_id", k).select("user_id", "fold")


def time_series_folds(spark: SparkSession, data_dir: str, n_splits: int = 3) -> DataFrame:
    s = StudyData(spark, data_dir)
    rows = s.next_order.select("user_id").join(s.context.select("user_id", "order_id"), "user_id", "inner")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    return sp.time_series_folds(rows, "order_id", ["user_id"], n_splits)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.class_weights(StudyData(spark, data_dir).reorder_split, LABEL)


def union_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen = StudyData(spark, data_dir).reorder_split.select(*PAIR, LABEL)
    pos = chosen.filter(F.col(LABEL) == 1)
    neg = chosen.filter(F.col(LABEL) == 0)
    return sp.union_shuffle(pos, neg, PAIR, 42).select("position", *PAIR, LABEL)


def reorder_validation(s: StudyData) -> DataFrame:
    return s.reorder_split.filter(F.col("split") == "validation")


def _scored_by_feature(s: StudyData) -> DataFrame:
    v = reorder_validation(s)
    return v.withColumn("prediction", (F.col("prod_reorder_rate") >= 0.5).cast("int"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_by_feature(StudyData(spark, data_dir)).filter(F.col("prod_reorder_rate").isNotNull())
    return mt.classification_metrics(scored, LABEL, "prediction")


def _scores(spark, data_dir) -> DataFrame:
    return mt.scored_rows(reorder_validation(StudyData(spark, data_dir)), LABEL, "prod_reorder_rate")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_auc(_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.average_precision(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_curve(_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.pr_curve(_scores(spark, data_dir))


def next_validation(s: StudyData) -> DataFrame:
    return s.next_split.filter(F.col("split") == "validation")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    v = next_validation(StudyData(spark, data_dir))
    return mt.regression_metrics(v, ds.NEXT_ORDER_TARGET, "user_mean_days_between_orders")


def residual_sample(scored: DataFrame, actual: str, predicted: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """min(n, rows) scored rows drawn repeatably, with actual - predicted."""
    rows = scored.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).select(
        "user_id", F.col(actual).cast("double").alias("actual"), F.col(predicted).cast("double").alias("predicted")
    )
    return sp.sample_rows(rows, n, seed, ["user_id"], "residuals").withColumn(
        "residual", F.col("actual") - F.col("predicted")
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    v = next_validation(StudyData(spark, data_dir))
    return residual_sample(v, ds.NEXT_ORDER_TARGET, "user_mean_days_between_orders")


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def with_noise(df: DataFrame, keys: list[str], sigma: float = 0.05, seed: int = 42, skip=()) -> DataFrame:
    """Every numeric cell plus an independent N(0, sigma) draw, as doubles.

    Draws come from hashes of the row key and column name, so they repeat
    for the seed whatever the partitioning.  NULL stays NULL; strings and
    the untouched key copies ``row_<key>`` are carried.
    """
    out = df.select(*[F.col(k).alias(f"row_{k}") for k in keys], *df.columns)
    for f in df.schema.fields:
        if f.name in skip or not isinstance(f.dataType, NUMERIC):
            continue
        noise = gaussian(seed, f"noise:{f.name}", *[F.col(f"row_{k}") for k in keys]) * F.lit(sigma)
        out = out.withColumn(f.name, F.col(f.name).cast("double") + noise)
    return out


def add_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    s.keep_lines()
    return with_noise(s.reorder.drop(LABEL), PAIR)
