"""Order headers and order lines: de-duplication, denormalisation, cleaning.

Partitioning plan: lines are hash-partitioned on ``order_id`` once; the
de-duplication and the join to the current headers (themselves aggregated on
``order_id``) then need no further exchange.  The catalogue is small and fixed,
so it is broadcast after a size check and the hot product never meets a
shuffle on ``product_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import long_rows
from basketry.session import bounded_broadcast, row_counts, tasks_for
from basketry.sources.schemas import HEADER_COLUMNS, LINE_KEY

# Order lines that one task de-duplicates and joins to their headers.
LINES_PER_TASK = 500_000

# Validation rules in the order they are tested; the first failure is the reason.
RULES = ["no_header", "bad_hour", "bad_gap", "bad_order_number", "bad_cart_position"]

CLEAN_COLUMNS = [
    "order_id",
    "product_id",
    "add_to_cart_order",
    "reordered",
    "aisle_id",
    "department_id",
    "aisle",
    "department",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]

HEADER_FIELDS = [
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]


def current_headers(orders: DataFrame, max_eval_sets: int = 64) -> DataFrame:
    """One header per ``order_id``: the row with the largest ``ingested_at``.

    Exact repeats collapse; a correction arriving later replaces the earlier
    row whatever the input order, so applying rows twice changes nothing.

    Every field is taken with ``max_by`` over fixed-width values so Spark
    keeps a hash aggregate with map-side combining.  ``eval_set`` is carried
    as its index in the (tiny) list of distinct values.
    """
    known = orders.filter("eval_set is not null").select("eval_set").distinct()
    values = [r[0] for r in known.limit(max_eval_sets + 1).collect()]
    others = [c for c in HEADER_COLUMNS if c not in ("order_id", "eval_set", "ingested_at")]
    if len(values) > max_eval_sets:
        fields = [c for c in HEADER_COLUMNS if c != "order_id"]
        return (
            orders.groupBy("order_id")
            .agg(F.max_by(F.struct(*fields), "ingested_at").alias("h"))
            .select("order_id", *[F.col(f"h.{c}").alias(c) for c in fields])
        )
    vocab = F.array(*[F.lit(v) for v in sorted(values)])
    code = F.array_position(vocab, F.col("eval_set")).cast("int")
    agg = orders.groupBy("order_id").agg(
        *[F.max_by(c, "ingested_at").alias(c) for c in others],
        F.max_by(code, "ingested_at").alias("_eval_code"),
        F.max("ingested_at").alias("ingested_at"),
    )
    eval_set = F.when(F.col("_eval_code") > 0, F.element_at(vocab, F.col("_eval_code")))
    return agg.withColumn("eval_set", eval_set).select(*HEADER_COLUMNS)


def by_order(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` partitioned on ``order_id`` over as many tasks as ``lines`` need.

    The number follows the lines, so a task's memory stays the same however long the history
    grows.  Headers dealt out by the same lines join them without another exchange.
    """
    return rows.repartition(tasks_for(lines.sparkSession, lines.count(), LINES_PER_TASK), "order_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once, partitioned on ``order_id``."""
    return by_order(lines, lines).dropDuplicates(LINE_KEY)


def product_catalog(
    products: DataFrame, aisles: DataFrame, departments: DataFrame, sizes: dict[str, int] | None = None
) -> DataFrame:
    """Every product with its aisle and department names (NULL when unknown).

    The aisle and department tables are fixed and tiny; ``sizes`` (row
    counts) decides whether they and, later, the catalogue are broadcast.
    """
    sizes = sizes or row_counts({"aisles": aisles, "departments": departments})
    return (
        products.join(bounded_broadcast(aisles, sizes["aisles"]), "aisle_id", "left")
        .join(bounded_broadcast(departments, sizes["departments"]), "department_id", "left")
        .select("product_id", "product_name", "aisle_id", "department_id", "aisle", "department")
    )


def _catalog_without_name(catalog: DataFrame, catalog_rows: int | None) -> DataFrame:
    """Catalogue ids and names; broadcast when its known size allows, else AQE decides."""
    small = catalog.select("product_id", "aisle_id", "department_id", "aisle", "department")
    return small if catalog_rows is None else bounded_broadcast(small, catalog_rows)


def tagged_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Both line tables in one, with ``source`` 'prior' or 'train'; repeats kept."""
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return prior.select(F.lit("prior").alias("source"), *cols).unionByName(
        train.select(F.lit("train").alias("source"), *cols)
    )


def lines_with_products(lines: DataFrame, catalog: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Attach catalogue ids and names by ``product_id``; unknown products keep NULLs."""
    return lines.join(_catalog_without_name(catalog, catalog_rows), "product_id", "left").select(
        *[c for c in lines.columns], "aisle_id", "department_id", "aisle", "department"
    )


def lines_with_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach header columns by ``order_id``; lines with no header keep NULLs."""
    return lines.join(headers.select("order_id", *HEADER_FIELDS), "order_id", "left").select(
        *[c for c in lines.columns], *HEADER_FIELDS
    )


def fill_gaps(lines: DataFrame) -> DataFrame:
    """A NULL ``days_since_prior_order`` becomes 0."""
    return lines.withColumn(
        "days_since_prior_order", F.coalesce(F.col("days_since_prior_order"), F.lit(0.0))
    )


def gap_fill_report(lines: DataFrame, by: str = "source") -> DataFrame:
    """Per group: rows and the percent of NULL gaps before and after the fill."""
    gap = F.col("days_since_prior_order")
    filled = F.coalesce(gap, F.lit(0.0))
    return lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg(gap.isNull().cast("double"))).alias("pct_null_before"),
        (F.lit(100.0) * F.avg(filled.isNull().cast("double"))).alias("pct_null_after"),
    )


def failed_rule() -> F.Column:
    """The first validation rule a joined, gap-filled line fails, or NULL."""
    hour = F.col("order_hour_of_day")
    return (
        F.when(F.col("_has_header").isNull(), F.lit("no_header"))
        .when(~hour.between(0, 23), F.lit("bad_hour"))
        .when(F.col("days_since_prior_order") < 0, F.lit("bad_gap"))
        .when(F.col("order_number") <= 0, F.lit("bad_order_number"))
        .when(F.col("add_to_cart_order") <= 0, F.lit("bad_cart_position"))
    )


def judged_lines(
    prior: DataFrame, headers: DataFrame, catalog: DataFrame | None, catalog_rows: int | None = None
) -> DataFrame:
    """Distinct history lines, denormalised, gap-filled, with ``reason`` (NULL if valid).

    ``gap_missing`` tells whether the gap was NULL before the fill.
    """
    lines = distinct_lines(prior).select("order_id", "product_id", "add_to_cart_order", "reordered")
    hdr = headers.select("order_id", *HEADER_FIELDS).withColumn("_has_header", F.lit(True))
    joined = lines.join(hdr, "order_id", "left")
    if catalog is not None:
        joined = joined.join(_catalog_without_name(catalog, catalog_rows), "product_id", "left")
    joined = joined.withColumn("gap_missing", F.col("days_since_prior_order").isNull())
    return fill_gaps(joined).withColumn("reason", failed_rule())


def is_valid() -> F.Column:
    """Whether a joined, gap-filled line has an hour in 0..23, a gap >= 0 and positive positions."""
    return (
        F.col("order_hour_of_day").between(0, 23)
        & (F.col("days_since_prior_order") >= 0)
        & (F.col("order_number") > 0)
        & (F.col("add_to_cart_order") > 0)
    )


def clean_lines(
    prior: DataFrame, headers: DataFrame, catalog: DataFrame, catalog_rows: int | None = None
) -> DataFrame:
    """Valid history lines with catalogue and header columns.

    A line is valid with a header, hour in 0..23, gap >= 0 after the fill,
    and positive order number and cart position.  Since a header is required,
    the header join is an inner join and the filter sits below it.
    """
    lines = distinct_lines(prior).select("order_id", "product_id", "add_to_cart_order", "reordered")
    hdr = headers.select("order_id", *HEADER_FIELDS)
    joined = fill_gaps(lines.join(hdr, "order_id", "inner"))
    valid = joined.filter(is_valid())
    cat = _catalog_without_name(catalog, catalog_rows)
    return valid.join(cat, "product_id", "left").select(*CLEAN_COLUMNS)


def quarantined_lines(prior: DataFrame, headers: DataFrame) -> DataFrame:
    """Every distinct history line failing a rule, with the first failed rule."""
    return (
        judged_lines(prior, headers, None)
        .filter(F.col("reason").isNotNull())
        .select("order_id", "product_id", "add_to_cart_order", "reason")
    )


def validity_audit(prior: DataFrame, headers: DataFrame) -> DataFrame:
    """Range and non-positive count of order number and cart position.

    Lines kept are those with a header, hour in 0..23 and gap >= 0.
    """
    lines = distinct_lines(prior).select("order_id", "add_to_cart_order")
    hdr = headers.select("order_id", "order_number", "order_hour_of_day", "days_since_prior_order")
    kept = fill_gaps(lines.join(hdr, "order_id", "inner")).filter(
        F.col("order_hour_of_day").between(0, 23) & (F.col("days_since_prior_order") >= 0)
    )
    cols = ["order_number", "add_to_cart_order"]
    aggs = []
    for c in cols:
        aggs += [
            F.min(c).cast("bigint").alias(f"{c}__min"),
            F.max(c).cast("bigint").alias(f"{c}__max"),
            F.count_if(F.col(c) <= 0).cast("bigint").alias(f"{c}__bad"),
        ]
    return long_rows(
        kept.agg(*aggs),
        [
            {
                "column_name": F.lit(c),
                "min_value": F.col(f"{c}__min"),
                "max_value": F.col(f"{c}__max"),
                "n_invalid": F.col(f"{c}__bad"),
            }
            for c in cols
        ],
    )
