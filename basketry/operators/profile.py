"""Profiling aggregates over the order history.

Each report is one or two passes of built-in aggregates.  Wide one-row
aggregates are turned into long reports by ``long_rows`` (a single explode),
so no report scans its input once per output row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import long_rows, safe_ratio

NARROW_TYPES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]
NARROW_COLUMNS = [
    "user_id",
    "order_id",
    "product_id",
    "order_number",
    "add_to_cart_order",
    "reordered",
    "order_dow",
    "order_hour_of_day",
]
# Columns that hang together: an order has one user, a product one aisle and department.
CARDINALITY_COLUMNS = [["user_id", "order_id"], ["product_id", "aisle_id", "department_id", "aisle", "department"]]


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count and comma-separated column names of each table, in one job."""
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame(
        [(name, len(df.columns), ",".join(df.columns)) for name, df in tables.items()],
        "table_name string, columns int, column_names string",
    )
    return F.broadcast(meta).join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), "columns", "column_names"
    )


def cardinality(df: DataFrame, groups=CARDINALITY_COLUMNS) -> DataFrame:
    """Exact distinct non-null values per column.

    Lines are first reduced to the distinct rows of each group of columns, so that no line
    is copied for every column.
    """
    counts = []
    for group in groups:
        distinct = df.select(*group).distinct()
        for c in group:
            one = distinct.select(c).distinct().agg(F.count(c).alias("n_distinct"))
            counts.append(one.select(F.lit(c).alias("column_name"), "n_distinct"))
    return reduce(DataFrame.unionByName, counts)


def label_shares(df: DataFrame, label: str, source: str) -> DataFrame:
    """Share of each non-null label value among the non-null values."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).cast("int").alias("value")).count()
    total = F.sum("count").over(Window.partitionBy(F.lit(source)))
    return counts.select(
        F.lit(source).alias("source"), "value", (F.col("count") / total).alias("share")
    )


def seasonality(lines: DataFrame) -> DataFrame:
    """Line counts by hour and by weekday in one pass; NULL values are left out."""
    dims = F.array(
        F.struct(F.lit("hour").alias("dimension"), F.col("order_hour_of_day").alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), F.col("order_dow").alias("value")),
    )
    return (
        lines.select(F.explode(dims).alias("d"))
        .select("d.*")
        .filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def describe(values: DataFrame, measure: str, col: str = "v") -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max of one column."""
    q = F.percentile(F.col(col).cast("double"), [0.25, 0.5, 0.75])
    return values.agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).cast("double").alias("min"),
        q.alias("_q"),
        F.max(col).cast("double").alias("max"),
    ).select(
        F.lit(measure).alias("measure"),
        "n",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def activity_summary(lines_with_headers: DataFrame) -> DataFrame:
    """Distinct orders per user and lines per product, described."""
    per_user = (
        lines_with_headers.filter(F.col("user_id").isNotNull())
        .select("user_id", "order_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    per_product = lines_with_headers.groupBy("product_id").agg(F.count(F.lit(1)).alias("v"))
    return describe(per_user, "orders_per_user").unionByName(describe(per_product, "lines_per_product"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Percent of NULLs per column, for columns that have any, in one pass."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    return long_rows(
        wide,
        [
            {"column_name": F.lit(c), "missing_percent": F.lit(100.0) * F.col(c) / F.col("__rows")}
            for c in cols
        ],
    ).filter(F.col("missing_percent") > 0)


def narrow_type(lo: int | None, hi: int | None) -> str:
    """The smallest signed integer type holding both values."""
    if lo is None or hi is None:
        return "tinyint"
    for name, tmin, tmax in NARROW_TYPES:
        if tmin <= lo and hi <= tmax:
            return name
    return "bigint"


def integer_ranges(df: DataFrame, cols=NARROW_COLUMNS) -> dict[str, tuple[int | None, int | None]]:
    row = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def narrowed(df: DataFrame, ranges: dict) -> DataFrame:
    """``df`` with each ranged column cast to its narrow type."""
    return df.withColumns({c: F.col(c).cast(narrow_type(*r)) for c, r in ranges.items()})


def narrow_report(spark, ranges: dict) -> DataFrame:
    return spark.createDataFrame(
        [(c, lo, hi, narrow_type(lo, hi)) for c, (lo, hi) in ranges.items()],
        "column_name string, min_value bigint, max_value bigint, narrow_type string",
    )


def density_histogram(df: DataFrame, cols, bins: int = 15) -> DataFrame:
    """Equal-width density bins per column; the last bin holds the maximum.

    Two passes: the ranges, then every bin count as one conditional aggregate,
    so empty bins appear without a join.
    """
    rng = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols]).first()
    aggs, rows = [F.count(F.lit(1)).alias("__n")], []
    for c in cols:
        lo, hi = rng[f"{c}__lo"], rng[f"{c}__hi"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        x = F.col(c).cast("double")
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
        aggs.append(F.count(c).alias(f"{c}__nn"))
        for i in range(1, bins + 1):
            aggs.append(F.count_if(b == i).alias(f"{c}__{i}"))
            rows.append(
                {
                    "column_name": F.lit(c),
                    "bin": F.lit(i),
                    "lower": F.lit(lo + (i - 1) * width),
                    "upper": F.lit(hi if i == bins else lo + i * width),
                    "n": F.col(f"{c}__{i}").cast("bigint"),
                    "density": F.col(f"{c}__{i}") / (F.col(f"{c}__nn") * F.lit(width)),
                }
            )
    return long_rows(df.agg(*aggs), rows)


def value_counts(df: DataFrame, cols) -> DataFrame:
    """``column_name``, ``value`` and ``n`` of every distinct non-null value, in one pass.

    Meant for columns with few distinct values, which reduce to a small table map-side.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    rows = df.select(F.inline(F.array(*cells))).filter(F.col("value").isNotNull())
    return rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def box_stats(counts: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR and outlier counts.

    ``counts`` has the distinct values of each ``stage`` and ``column_name`` with their
    number ``n``.
    """
    x, by = F.col("value"), ["stage", "column_name"]
    quartiles = counts.groupBy(*by).agg(F.percentile("value", [0.25, 0.5, 0.75], F.col("n")).alias("_q"))
    q1, median, q3 = (F.col("_q")[i] for i in range(3))
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return counts.join(quartiles, by).groupBy(*by).agg(
        F.first(q1).alias("q1"),
        F.first(median).alias("median"),
        F.first(q3).alias("q3"),
        # Values beyond the whiskers are exactly those outside the fences.
        F.min(F.when(x >= low, x)).alias("whisker_low"),
        F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.sum(F.when((x < low) | (x > high), F.col("n")).otherwise(0)).alias("n_outliers"),
    )


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-null.

    NULL when either side is constant on those rows (a bare ``corr`` would
    raise on the zero variance under ANSI mode).
    """
    aggs, rows = [], []
    for a in cols:
        for b in cols:
            x = F.when(F.col(b).isNotNull(), F.col(a).cast("double"))
            y = F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
            name = f"{a}__{b}"
            aggs.append(
                F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(name)
            )
            rows.append({"a": F.lit(a), "b": F.lit(b), "r": F.col(name)})
    return long_rows(df.agg(*aggs), rows)


def top_values(df: DataFrame, numeric_dims, text_dims, k: int = 10) -> DataFrame:
    """The k most frequent non-null values of each dimension; ties by value.

    One pass explodes the dimensions; the per-dimension rank uses a
    ``rank <= k`` window, which Spark limits per partition before sorting.
    """
    entries = [
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), F.col(d).cast("double").alias("num"))
        for d in numeric_dims
    ] + [
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), F.lit(None).cast("double").alias("num"))
        for d in text_dims
    ]
    counts = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .filter(F.col("value").isNotNull())
        .groupBy("dimension", "value", "num")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    w = Window.partitionBy("dimension").orderBy(F.desc("n_lines"), F.asc("num"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("dimension", F.col("rank").cast("int"), "value", "n_lines")
    )


def approx_outlier_bounds(df: DataFrame, cols, rel_error: float = 1e-4) -> DataFrame:
    """Approximate 1% and 99% bounds (values of the column) and counts outside."""
    accuracy = int(round(1.0 / rel_error))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.01, 0.99], accuracy).alias(c) for c in cols]).first()
    bounds = {c: (None, None) if row[c] is None else (float(row[c][0]), float(row[c][1])) for c in cols}
    from basketry.operators.features import outlier_report

    return outlier_report(df, bounds, cols)


def approx_distinct_counts(df: DataFrame, cols, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts; repeated values never raise the figure."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return long_rows(
        wide, [{"column_name": F.lit(c), "n_distinct_approx": F.col(c).cast("bigint")} for c in cols]
    )


def late_line_audit(lines: DataFrame, headers: DataFrame, late_hours: int = 24) -> DataFrame:
    """Lines arriving more than ``late_hours`` after their header, per arrival date."""
    hdr = headers.select("order_id", F.col("ingested_at").alias("_h_at"))
    joined = lines.select("order_id", "ingested_at").join(hdr, "order_id", "inner")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("_h_at"), F.col("ingested_at"))
    late = joined.withColumn("_delay", delay_us).filter(F.col("_delay") > F.lit(late_hours * 3600 * 10**6))
    return late.groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(F.floor(F.col("_delay") / F.lit(86400 * 10**6))).cast("int").alias("max_delay_days"),
    )


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes x class size) per label value present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(F.lit(1))
    return counts.select(
        label,
        "n_rows",
        safe_ratio(F.sum("n_rows").over(w), F.count(F.lit(1)).over(w) * F.col("n_rows")).alias("weight"),
    )


def length_deciles(users: DataFrame, length: str = "user_total_orders") -> DataFrame:
    """``length`` and ``decile``: 1 + floor(10 x share of users with a shorter history).

    Equal lengths share a decile.  The table has one row per distinct length, at most the
    number of orders of the longest history.
    """
    counts = sorted((r[0], r[1]) for r in users.groupBy(length).count().collect())
    n, shorter, rows = sum(c for _, c in counts), 0, []
    for value, count in counts:
        rows.append((value, 1 + 10 * shorter // n))
        shorter += count
    return users.sparkSession.createDataFrame(rows, f"{length} bigint, decile int")


def feature_drift(rows: DataFrame, deciles: DataFrame, label: str, length: str = "user_total_orders") -> DataFrame:
    """Per decile and feature: rows, share of NULLs, and means over all rows and by label.

    All features are aggregated in one pass; text features have no means.
    """
    features = [(f.name, f.dataType.simpleString() == "string") for f in rows.schema.fields if f.name != label]
    nothing, aggs = F.lit(None).cast("double"), []
    for c, text in features:
        x = nothing if text else F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.avg(F.when(F.col(label) == 1, x)).alias(f"{c}__yes"),
            F.avg(F.when(F.col(label) == 0, x)).alias(f"{c}__no"),
        ]
    wide = rows.join(F.broadcast(deciles), length).groupBy("decile").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return long_rows(
        wide,
        [
            {
                "decile": F.col("decile"),
                "feature": F.lit(c),
                "rows": F.col("_rows"),
                "null_share": F.lit(1.0) - F.col(f"{c}__n") / F.col("_rows"),
                "mean": F.col(f"{c}__mean"),
                "mean_reordered": F.col(f"{c}__yes"),
                "mean_not_reordered": F.col(f"{c}__no"),
            }
            for c, _ in features
        ],
    )
