"""Repeatable samples and splits with exact row counts.

Random order is a salted hash of the row key, so which rows are drawn does
not depend on partitioning, and each row is equally likely.  The ``purpose``
salt keeps, say, a split independent of an earlier sample.  Exact counts come
from ``ranking.take_first``; ordered splits from ``ranking.positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import ranking as rk


def hashed(df: DataFrame, seed: int, purpose: str, keys: list[str]) -> DataFrame:
    return rk.with_hash(df, seed, purpose, keys).withColumn(rk.BUCKET, rk.hash_bucket())


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(rk.HASH, rk.BUCKET, "_take", "_pos")


def sample_rows(df: DataFrame, n: int, seed: int, keys: list[str], purpose: str = "sample") -> DataFrame:
    """Exactly min(n, rows) distinct rows, without replacement."""
    d = hashed(df, seed, purpose, keys)
    counts = rk.bucket_counts(d, None)
    total = sum(counts.values())
    out = rk.take_first(d, [rk.HASH, *keys], min(n, total), counts=counts)
    return _drop_helpers(out.filter("_take"))


def per_class_sample(
    df: DataFrame, label: str, quota_of, seed: int, keys: list[str], purpose: str
) -> DataFrame:
    """Rows drawn per class; ``quota_of(class sizes) -> {class: rows}``."""
    d = hashed(df, seed, purpose, keys)
    counts = rk.bucket_counts(d, label)
    quotas = quota_of(rk.group_sizes(counts))
    out = rk.take_first(d, [rk.HASH, *keys], quotas, group=label, counts=counts)
    return _drop_helpers(out.filter("_take"))


def downsample_negatives(
    df: DataFrame, label: str, keys: list[str], ratio: int = 5, seed: int = 42
) -> DataFrame:
    """Every positive row and exactly min(ratio x positives, negatives) negatives."""

    def quotas(sizes):
        p, n = sizes.get(1, 0), sizes.get(0, 0)
        return {1: p, 0: min(ratio * p, n)}

    return per_class_sample(df, label, quotas, seed, keys, "downsample")


def balanced_sample(
    df: DataFrame, label: str, keys: list[str], n_total: int = 8000, seed: int = 42
) -> DataFrame:
    """Up to n_total // 2 rows of each class; a short class is not topped up."""
    return per_class_sample(
        df, label, lambda sizes: {g: min(n_total // 2, c) for g, c in sizes.items()}, seed, keys, "balanced"
    )


def random_split(
    df: DataFrame, keys: list[str], test_share: float = 0.2, seed: int = 42, purpose: str = "split"
) -> DataFrame:
    """``split`` = 'validation' for exactly ceil(share x n) rows, else 'train'."""
    d = hashed(df, seed, purpose, keys)
    counts = rk.bucket_counts(d, None)
    m = rk.share_count(sum(counts.values()), test_share)
    out = rk.take_first(d, [rk.HASH, *keys], m, counts=counts)
    return _drop_helpers(
        out.withColumn("split", F.when(F.col("_take"), F.lit("validation")).otherwise(F.lit("train")))
    )


def stratified_split(
    df: DataFrame, label: str, keys: list[str], test_share: float = 0.2, seed: int = 42, purpose: str = "split"
) -> DataFrame:
    """Validation rows per class by largest remainders, ceil(share x n) in total."""
    d = hashed(df, seed, purpose, keys)
    counts = rk.bucket_counts(d, label)
    quotas = rk.stratified_quotas(rk.group_sizes(counts), test_share)
    out = rk.take_first(d, [rk.HASH, *keys], quotas, group=label, counts=counts)
    return _drop_helpers(
        out.withColumn("split", F.when(F.col("_take"), F.lit("validation")).otherwise(F.lit("train")))
    )


def ordered_positions(df: DataFrame, order_col: str, keys: list[str] | None = None) -> DataFrame:
    """Rows numbered 0..n-1 by ``order_col`` (then ``keys``), as ``_pos``."""
    d = rk.with_range_bucket(df, order_col)
    return rk.positions(d, [order_col, *(keys or [])]).drop(rk.BUCKET)


def ordered_holdout(df: DataFrame, order_col: str, train_share: float = 0.8) -> DataFrame:
    """The first floor(share x n) rows in ``order_col`` order train; the rest are held out."""
    d = rk.with_range_bucket(df, order_col)
    counts = rk.bucket_counts(d, None)
    m = rk.share_count(sum(counts.values()), train_share, up=False)
    out = rk.take_first(d, [order_col], m, counts=counts)
    return _drop_helpers(
        out.withColumn("split", F.when(F.col("_take"), F.lit("train")).otherwise(F.lit("holdout")))
    )


def fold_bounds(n: int, k: int) -> list[int]:
    """End positions (exclusive) of k contiguous folds; the first n mod k are larger."""
    base, extra = divmod(n, k)
    ends, acc = [], 0
    for i in range(k):
        acc += base + (1 if i < extra else 0)
        ends.append(acc)
    return ends


def kfold_assign(df: DataFrame, order_col: str, k: int = 3) -> DataFrame:
    """``fold`` 0..k-1 over contiguous blocks in ``order_col`` order."""
    d = rk.with_range_bucket(df, order_col)
    n = sum(rk.bucket_counts(d, None).values())
    out = rk.positions(d, [order_col])
    ends = fold_bounds(n, k)
    fold = None
    for i, e in enumerate(ends[:-1]):
        cond = F.col("_pos") < e
        fold = F.when(cond, F.lit(i)) if fold is None else fold.when(cond, F.lit(i))
    fold = F.lit(k - 1) if fold is None else fold.otherwise(F.lit(k - 1))
    return _drop_helpers(out.withColumn("fold", fold.cast("int")))


def time_series_roles(n: int, n_splits: int = 3) -> list[tuple[int, int, int]]:
    """Per fold i: (fold, test start, test end exclusive); training is everything before."""
    b = n // (n_splits + 1)
    return [(i, n - (n_splits + 1 - i) * b, n - (n_splits - i) * b) for i in range(1, n_splits + 1)]


def time_series_folds(df: DataFrame, order_col: str, keys: list[str], n_splits: int = 3) -> DataFrame:
    """(fold, key..., role) rows of expanding-window folds in ``order_col`` order."""
    d = rk.with_range_bucket(df, order_col)
    n = sum(rk.bucket_counts(d, None).values())
    out = rk.positions(d, [order_col])
    p = F.col("_pos")
    entries = []
    for fold, start, end in time_series_roles(n, n_splits):
        role = F.when((p >= start) & (p < end), F.lit("test")).when(p < start, F.lit("train"))
        entries.append(F.struct(F.lit(fold).alias("fold"), role.alias("role")))
    return (
        out.select(*keys, F.explode(F.array(*entries)).alias("f"))
        .select(F.col("f.fold").alias("fold"), *keys, F.col("f.role").alias("role"))
        .filter(F.col("role").isNotNull())
    )


def union_shuffle(a: DataFrame, b: DataFrame, keys: list[str], seed: int = 42) -> DataFrame:
    """Union keeping duplicates, numbered 1..n in a seeded random order."""
    d = hashed(a.unionByName(b), seed, "shuffle", keys)
    out = rk.positions(d, [rk.HASH, *keys])
    return _drop_helpers(out.withColumn("position", F.col("_pos") + 1))
