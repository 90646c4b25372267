"""Labelled datasets: reorder candidates (classification) and next-order rows (regression).

Candidates are only the (user, product) pairs already in history, never all
users x all products.  Pair, user and context tables share the ``user_id``
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import bounded_broadcast, cut_lineage


REORDER_COLUMNS = [
    "user_id",
    "product_id",
    "user_prod_prior_purchase_count",
    "user_prod_avg_reorder_prob",
    "user_prod_days_since_last_purchase_orders",
    "user_total_orders",
    "user_avg_basket_size",
    "user_reorder_ratio",
    "user_mean_days_between_orders",
    "user_last_order_recency",
    "prod_orders",
    "prod_reorder_rate",
    "prod_avg_add_to_cart_order",
    "prod_avg_order_number_when_bought",
    "aisle_id",
    "department_id",
    "aisle",
    "department",
    "order_dow",
    "order_hour_of_day",
]
REORDER_LABEL = "y_reordered_next"

NEXT_ORDER_COLUMNS = [
    "user_id",
    "user_total_orders",
    "user_avg_basket_size",
    "user_reorder_ratio",
    "user_mean_days_between_orders",
    "user_last_order_recency",
    "order_dow",
    "order_hour_of_day",
]
NEXT_ORDER_TARGET = "target_days_to_next_order"


def with_products(rows: DataFrame, products: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rows`` with the features and the catalogue columns of their product.

    What is known of a product is written and counted first, and broadcast when it is small enough.
    """
    cat = catalog.select("product_id", "aisle_id", "department_id", "aisle", "department")
    by_product = cut_lineage(products.join(cat, "product_id", "full"))
    return rows.join(bounded_broadcast(by_product, by_product.count()), "product_id", "left")


def with_users(rows: DataFrame, users: DataFrame, context: DataFrame) -> DataFrame:
    """``rows`` with the features of their user and the weekday and hour of the next order."""
    ctx = context.select("user_id", "order_dow", "order_hour_of_day")
    return rows.join(users, "user_id", "left").join(ctx, "user_id", "left")


def reorder_candidates(
    pairs: DataFrame,
    users: DataFrame,
    products: DataFrame,
    catalog: DataFrame,
    context: DataFrame,
) -> DataFrame:
    """Every history pair with user, product, catalogue and next-order columns.

    Pairs stay where the user features put them.
    """
    return with_products(with_users(pairs, users, context), products, catalog).select(*REORDER_COLUMNS)


def with_reorder_label(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``pairs`` with ``y_reordered_next``: 1 when reordered next time, else 0.

    ``labels`` lists the pairs reordered next.  They are few for a user, one order's products,
    so they are joined as a list by user, and ``pairs`` are not shuffled again.
    """
    baskets = labels.groupBy("user_id").agg(F.collect_set("product_id").alias("_next"))
    again = F.coalesce(F.array_contains("_next", F.col("product_id")), F.lit(False))
    return pairs.join(baskets, "user_id", "left").withColumn(REORDER_LABEL, again.cast("tinyint")).drop("_next")


def reorder_dataset(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Candidates with their label ``y_reordered_next``."""
    return with_reorder_label(candidates, labels).select(*REORDER_COLUMNS, REORDER_LABEL)


def next_order_dataset(users: DataFrame, context: DataFrame) -> DataFrame:
    """Users with both clean history and a next order, with its context and target."""
    ctx = context.select("user_id", "order_dow", "order_hour_of_day", NEXT_ORDER_TARGET)
    return users.join(ctx, "user_id", "inner").select(*NEXT_ORDER_COLUMNS, NEXT_ORDER_TARGET)
