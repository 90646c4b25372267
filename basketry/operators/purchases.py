"""What is bought together, and how long customers wait before buying a product again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import bounded_broadcast, cut_lineage


def order_days(headers: DataFrame) -> DataFrame:
    """Day of each order since its user's first: the gaps up to it, unknown and negative ones as 0."""
    so_far = Window.partitionBy("user_id").orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.greatest(F.coalesce("days_since_prior_order", F.lit(0.0)), F.lit(0.0))
    return headers.select("order_id", F.sum(gap).over(so_far).alias("day"))


def repurchase_cycles(clean: DataFrame, headers: DataFrame) -> DataFrame:
    """Per user and product: purchases, mean days between them, days since the last, days until due.

    An order counts once for a product.  Days since the last purchase run to the user's last
    order in ``clean``; a single purchase has no cycle.
    """
    bought = clean.groupBy("order_id", "user_id", "product_id").agg(F.lit(1).alias("_one"))
    pairs = (
        bought.join(order_days(headers), "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.count("_one").alias("purchases"), F.min("day").alias("_first"), F.max("day").alias("_last"))
    )
    mean = F.when(F.col("purchases") > 1, (F.col("_last") - F.col("_first")) / (F.col("purchases") - 1))
    since = F.max("_last").over(Window.partitionBy("user_id")) - F.col("_last")
    return pairs.select(
        "user_id",
        "product_id",
        "purchases",
        mean.alias("mean_days_between"),
        since.alias("days_since_last"),
        (mean - since).alias("days_until_due"),
    )


def bought_together(clean: DataFrame) -> DataFrame:
    """Every pair of products that an order has both of, with its orders and its lift.

    Baskets are small, so pairs are made inside each order and counted before they are
    shuffled; the popular ones add up where they arise.
    """
    baskets = cut_lineage(clean.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    n_orders = baskets.count()
    orders = cut_lineage(baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    n_products = orders.count()
    later = lambda i: F.slice("products", i + 2, F.size("products"))
    pairs = F.transform("products", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    both = baskets.select(F.inline(F.flatten(pairs))).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for side in "ab":
        named = orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        both = both.join(bounded_broadcast(named, n_products), f"product_{side}")
    lift = F.col("orders_both") * F.lit(float(n_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
