"""Clipping and the user, product and user-product feature tables.

Shuffle plan: the clipped lines are hash-partitioned on ``user_id`` once.
The order-level and user-level aggregates, the pair aggregate and the
per-user window all accept that partitioning, so they add no exchange.
Product features aggregate partially before their shuffle, so the hot
product (a tenth of all lines) is reduced map-side to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import clip, long_rows, safe_ratio

CLIP_COLUMNS = ["add_to_cart_order", "days_since_prior_order", "order_number"]
CLIP_QUANTILES = (0.01, 0.99)
#: What features need of a history line.
LINE_COLUMNS = ["user_id", "order_id", "product_id", "reordered", *CLIP_COLUMNS]

USER_FEATURES = [
    "user_id",
    "user_total_orders",
    "user_avg_basket_size",
    "user_reorder_ratio",
    "user_mean_days_between_orders",
    "user_last_order_recency",
]
PRODUCT_FEATURES = [
    "product_id",
    "prod_orders",
    "prod_reorder_rate",
    "prod_avg_add_to_cart_order",
    "prod_avg_order_number_when_bought",
]
PAIR_FEATURES = [
    "user_id",
    "product_id",
    "user_prod_prior_purchase_count",
    "user_prod_avg_reorder_prob",
    "user_prod_days_since_last_purchase_orders",
]
CONTEXT_COLUMNS = ["user_id", "order_id", "order_dow", "order_hour_of_day", "target_days_to_next_order"]


def quantile_bounds(
    df: DataFrame, cols=CLIP_COLUMNS, probs=CLIP_QUANTILES
) -> dict[str, tuple[float | None, float | None]]:
    """Exact interpolated quantiles (position p x (n - 1)) of each column.

    ``percentile`` keeps one counter per distinct value; cart position, gap
    and order number have at most a few hundred, so the state stays tiny at
    any row count and merges map-side.
    """
    row = df.agg(*[F.percentile(F.col(c).cast("double"), list(probs)).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        v = row[c]
        out[c] = (None, None) if v is None else (float(v[0]), float(v[-1]))
    return out


def outlier_report(df: DataFrame, bounds: dict, cols=CLIP_COLUMNS) -> DataFrame:
    """Per column: the bounds and the counts strictly below and above them."""
    aggs = []
    for c in cols:
        lo, hi = bounds[c]
        x = F.col(c).cast("double")
        aggs += [
            F.count_if(x < F.lit(lo)).alias(f"{c}__below"),
            F.count_if(x > F.lit(hi)).alias(f"{c}__above"),
        ]
    return long_rows(
        df.agg(*aggs),
        [
            {
                "column_name": F.lit(c),
                "lo": F.lit(bounds[c][0]).cast("double"),
                "hi": F.lit(bounds[c][1]).cast("double"),
                "n_below": F.col(f"{c}__below").cast("bigint"),
                "n_above": F.col(f"{c}__above").cast("bigint"),
            }
            for c in cols
        ],
    )


def winsorize(df: DataFrame, bounds: dict, cols=CLIP_COLUMNS) -> DataFrame:
    """Clip each column to its bounds as a double; NULL stays NULL.

    The unclipped cart position is kept as ``raw_add_to_cart_order``.
    """
    out = df
    if "add_to_cart_order" in cols:
        out = out.withColumn("raw_add_to_cart_order", F.col("add_to_cart_order"))
    return out.withColumns({c: clip(c, *bounds[c]) for c in cols})


def by_user(clipped: DataFrame) -> DataFrame:
    """The clipped lines needed for user and pair features, partitioned on user."""
    return clipped.select(*LINE_COLUMNS).repartition("user_id")


def basket_sizes(clean: DataFrame) -> DataFrame:
    """Lines per (user, order) of the cleaned history."""
    return clean.groupBy("user_id", "order_id").agg(F.count("product_id").alias("basket_size"))


def user_features(lines_by_user: DataFrame) -> DataFrame:
    """Per-user order count, basket size, reorder ratio, mean gap and last-order gap.

    The mean gap is over lines (an order counts once per line).  The last
    order is the largest clipped order number, the smallest order id on a tie.
    Orders are first folded per (user, clipped order number): sums and counts
    add up, and the gap kept per level is the one of its smallest order id.
    The order number is then unique per user, so every step is a hash
    aggregate with fixed-width buffers, and all run on the user partitioning.
    """
    orders = lines_by_user.groupBy("user_id", "order_id").agg(
        F.count("product_id").alias("basket"),
        F.sum("reordered").alias("r_sum"),
        F.count("reordered").alias("r_cnt"),
        F.sum("days_since_prior_order").alias("g_sum"),
        F.count("days_since_prior_order").alias("g_cnt"),
        F.max("days_since_prior_order").alias("gap"),
        F.max("order_number").alias("onum"),
    )
    levels = orders.groupBy("user_id", "onum").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("basket").alias("basket"),
        *[F.sum(c).alias(c) for c in ("r_sum", "r_cnt", "g_sum", "g_cnt")],
        F.min_by("gap", "order_id").alias("gap"),
    )
    return levels.groupBy("user_id").agg(
        F.sum("n_orders").alias("user_total_orders"),
        (F.sum("basket") / F.sum("n_orders")).alias("user_avg_basket_size"),
        safe_ratio(F.sum("r_sum"), F.sum("r_cnt"), zero=None).alias("user_reorder_ratio"),
        safe_ratio(F.sum("g_sum"), F.sum("g_cnt"), zero=None).alias("user_mean_days_between_orders"),
        F.max_by("gap", "onum").alias("user_last_order_recency"),
    )


def product_features(clipped: DataFrame) -> DataFrame:
    """Per-product line count, reorder rate, mean cart position and order number."""
    return clipped.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("prod_orders"),
        F.avg("reordered").alias("prod_reorder_rate"),
        F.avg("add_to_cart_order").alias("prod_avg_add_to_cart_order"),
        F.avg("order_number").alias("prod_avg_order_number_when_bought"),
    )


def user_product_features(lines_by_user: DataFrame) -> DataFrame:
    """Per pair: purchases, reorder share, and orders since the pair's last purchase.

    The last measure is the user's largest clipped order number minus the
    pair's; it counts orders, not days.
    """
    pairs = lines_by_user.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("user_prod_prior_purchase_count"),
        F.avg("reordered").alias("user_prod_avg_reorder_prob"),
        F.max("order_number").alias("_pair_last"),
    )
    user_last = F.max("_pair_last").over(Window.partitionBy("user_id"))
    return pairs.withColumn(
        "user_prod_days_since_last_purchase_orders", user_last - F.col("_pair_last")
    ).select(*PAIR_FEATURES)


def next_order_headers(train_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Headers of orders that have at least one (de-duplicated) train line."""
    ids = train_lines.select("order_id").distinct()
    return headers.join(ids, "order_id", "left_semi")


def next_order_context(train_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per user: the train order with the smallest id, its weekday, hour and gap.

    The gap is the regression target, with NULL (and NaN) as 0; nothing is
    validated or clipped.
    """
    return order_context(next_order_headers(train_lines, headers))


def order_context(headers: DataFrame) -> DataFrame:
    """Per user: weekday, hour and gap of the order with the smallest id among ``headers``."""
    first = headers.groupBy("user_id").agg(
        F.min("order_id").alias("order_id"),
        F.min_by("order_dow", "order_id").alias("order_dow"),
        F.min_by("order_hour_of_day", "order_id").alias("order_hour_of_day"),
        F.min_by("days_since_prior_order", "order_id").alias("_gap"),
    )
    return first.select(
        "user_id",
        "order_id",
        "order_dow",
        "order_hour_of_day",
        F.coalesce(F.col("_gap"), F.lit(0.0)).alias("target_days_to_next_order"),
    )


def next_order_labels(train_lines: DataFrame, context: DataFrame) -> DataFrame:
    """(user, product) pairs reordered in the user's next order; repeats may occur."""
    return (
        train_lines.filter(F.col("reordered") == 1)
        .select("order_id", "product_id")
        .join(context.select("order_id", "user_id"), "order_id", "inner")
        .select("user_id", "product_id")
    )
