"""Exact global ranks without a single-task window.

Rows are ordered by a key (a salted hash for random order, or an id).  A
bucket column that never decreases along that order splits the rows into
ranges; per-bucket counts form a small table (at most a few thousand rows per
group) that the driver turns into offsets.  Then

* ``take_first`` marks the first ``m`` rows: only the bucket that the cut
  crosses is ranked, to find the last key taken, and every row is then
  compared with that key in one pass;
* ``positions`` numbers every row: offset of its bucket plus its row number
  inside the bucket, a window over many small partitions.

Results depend only on the data and the order key, never on partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import seeded_hash

HASH = "_h"
BUCKET = "_b"
HASH_BUCKET_BITS = 14


def with_hash(df: DataFrame, seed: int, purpose: str, keys: list[str]) -> DataFrame:
    """Add the salted 63-bit hash used as a repeatable random order."""
    return df.withColumn(HASH, seeded_hash(seed, purpose, *keys))


def hash_bucket(bits: int = HASH_BUCKET_BITS) -> Column:
    """Top bits of the hash: uniform buckets that follow the hash order."""
    return F.shiftright(F.col(HASH), 63 - bits).cast("int")


def with_range_bucket(df: DataFrame, col: str, n_buckets: int = 256, rel_error: float = 1e-3) -> DataFrame:
    """Add a bucket that follows ``col``'s order, from approximate quantile splits.

    The splits only balance the buckets; ranks stay exact whatever they are.
    """
    x = f"{BUCKET}_x"
    probs = [i / n_buckets for i in range(1, n_buckets)]
    tmp = df.withColumn(x, F.col(col).cast("double"))
    qs = tmp.approxQuantile(x, probs, rel_error) if probs else []
    if not qs:  # no values: nothing to balance
        return df.withColumn(BUCKET, F.lit(0))
    splits = [-math.inf] + sorted(set(q for q in qs if q is not None and not math.isnan(q))) + [math.inf]
    out = Bucketizer(splits=splits, inputCol=x, outputCol=f"{BUCKET}_d", handleInvalid="keep").transform(tmp)
    return out.withColumn(BUCKET, F.col(f"{BUCKET}_d").cast("int")).drop(x, f"{BUCKET}_d")


def bucket_counts(df: DataFrame, group: str | None) -> dict:
    """{(group value, bucket): rows}; a small table collected to the driver."""
    keys = ([group] if group else []) + [BUCKET]
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()
    return {((r[group] if group else None), r[BUCKET]): int(r["n"]) for r in rows}


def group_sizes(counts: dict) -> dict:
    out: dict = {}
    for (g, _), n in counts.items():
        out[g] = out.get(g, 0) + n
    return out


def _cut_points(counts: dict, quotas: dict) -> dict:
    """Per group: (crossing bucket, rows to take inside it)."""
    cut = {}
    by_group: dict = {}
    for (g, b), n in counts.items():
        by_group.setdefault(g, []).append((b, n))
    for g, items in by_group.items():
        m = int(quotas.get(g, 0))
        total = 0
        cut[g] = (None, 0)  # take nothing
        if m <= 0:
            continue
        for b, n in sorted(items):
            if total + n >= m:
                cut[g] = (b, m - total)
                break
            total += n
        else:
            cut[g] = (math.inf, 0)  # take everything
    return cut


def _group_expr(group: str | None, mapping: dict, default) -> Column:
    """A literal lookup from group value to a number (NULL group -> default)."""
    if group is None:
        v = mapping.get(None, default)
        return F.lit(v)
    expr = None
    for g, v in mapping.items():
        cond = F.col(group).isNull() if g is None else F.col(group) == F.lit(g)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)


def take_first(
    df: DataFrame,
    order_cols: list[str],
    quotas: dict | int,
    group: str | None = None,
    counts: dict | None = None,
    flag: str = "_take",
) -> DataFrame:
    """Mark with ``flag`` the first ``quota`` rows of each group in ``order_cols`` order.

    ``df`` must carry a ``_b`` bucket column that never decreases along
    ``order_cols``, which tell rows apart.  ``quotas`` maps group values to row counts (or is one
    count without groups).
    """
    counts = counts if counts is not None else bucket_counts(df, group)
    if not isinstance(quotas, dict):
        quotas = {None: quotas}
    cut = _cut_points(counts, quotas)
    big = 2**31 - 1
    cut_bucket = {g: (-1 if b is None else (big if b == math.inf else b)) for g, (b, _) in cut.items()}
    cut_k = {g: k for g, (_, k) in cut.items()}
    cb = _group_expr(group, cut_bucket, -1)
    ck = _group_expr(group, cut_k, 0)
    b = F.col(BUCKET)
    keys = [group] if group else []
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    edge = df.filter(b == cb).select(*dict.fromkeys([*keys, *order_cols]), ck.alias("_k"))
    last = edge.withColumn("_rn", F.row_number().over(w)).filter("_rn = _k").collect()  # one row per group
    types = {f.name: f.dataType for f in df.schema.fields}
    inside = F.lit(False)
    for row in last:
        upto = F.struct(*order_cols) <= F.struct(*[F.lit(row[c]).cast(types[c]).alias(c) for c in order_cols])
        inside = inside | (upto & F.col(group).eqNullSafe(F.lit(row[group])) if group else upto)
    return df.withColumn(flag, (b < cb) | ((b == cb) & inside))


def positions(df: DataFrame, order_cols: list[str], pos: str = "_pos") -> DataFrame:
    """Number every row 0..n-1 in ``order_cols`` order (``df`` carries ``_b``).

    Bucket offsets form a table of at most one row per bucket, broadcast to
    the rows; the row number is taken inside each bucket only.
    """
    counts = bucket_counts(df, None)
    offsets, total = [], 0
    for (_, bkt), n in sorted(counts.items(), key=lambda kv: kv[0][1]):
        offsets.append((bkt, total))
        total += n
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], f"{BUCKET} int, _off long")
    w = Window.partitionBy(BUCKET).orderBy(*order_cols)
    return (
        df.join(F.broadcast(off), BUCKET, "left")
        .withColumn(pos, (F.col("_off") + F.row_number().over(w) - 1).cast("bigint"))
        .drop("_off")
    )


def share_count(n: int, share: float, up: bool = True) -> int:
    """ceil (or floor) of share x n, computed exactly."""
    q = Fraction(str(share)) * n
    return math.ceil(q) if up else math.floor(q)


def stratified_quotas(sizes: dict, share: float) -> dict:
    """Per class floor or ceil of share x n_c, summing to ceil(share x n).

    Largest remainders get the extra rows; ties go to the smaller class value.
    """
    n = sum(sizes.values())
    target = share_count(n, share)
    exact = {g: Fraction(str(share)) * c for g, c in sizes.items()}
    quotas = {g: math.floor(v) for g, v in exact.items()}
    left = target - sum(quotas.values())
    order = sorted(sizes, key=lambda g: (-(exact[g] - quotas[g]), g))
    for g in order[: max(left, 0)]:
        quotas[g] += 1
    return quotas


def running_totals(
    df: DataFrame, order_cols: list[str], value_cols: list[str], suffix: str = "_cum", group: str | None = None
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_cols`` order (per ``group``).

    Like ``positions``: per-bucket totals (``df`` carries ``_b``) give each
    bucket's starting sums, and the window runs inside buckets only.
    """
    gcols = ([group] if group else []) + [BUCKET]
    totals = df.groupBy(*gcols).agg(*[F.sum(v).alias(v) for v in value_cols]).collect()
    offsets, acc = [], {}
    for r in sorted(totals, key=lambda r: ((str(r[group]) if group else ""), r[BUCKET])):
        g = r[group] if group else None
        run = acc.get(g, [0.0] * len(value_cols))
        offsets.append(((g,) if group else ()) + (r[BUCKET], *[float(x) for x in run]))
        acc[g] = [a + float(r[v] or 0) for a, v in zip(run, value_cols)]
    spark = df.sparkSession
    gtype = [f.dataType.simpleString() for f in df.schema.fields if f.name == group] if group else []
    schema = ", ".join(
        ([f"{group} {gtype[0]}"] if group else []) + [f"{BUCKET} int"] + [f"_o_{v} double" for v in value_cols]
    )
    if not offsets:
        offsets = [((None,) if group else ()) + (0, *[0.0] * len(value_cols))]
    off = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy(*gcols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(F.broadcast(off), gcols, "left")
    for v in value_cols:
        out = out.withColumn(v + suffix, F.col(f"_o_{v}") + F.sum(v).over(w))
    return out.drop(*[f"_o_{v}" for v in value_cols])
