"""Connected components of a large graph, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for nodes with an edge.

    ``edges`` has two columns of one ordered type; direction, repeats and loops don't
    matter.  Large and small stars alternate: every node hands its smallest neighbour to
    the others until each component is a star around its smallest node.  The number of
    rounds grows with the logarithm of the graph, and a round shuffles one row per edge.
    """
    a, b = edges.columns
    links = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links, before = cut_lineage(links), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(least.filter("m < u").select("u", F.col("m").alias("v"))).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.unionByName(root.select("u", F.col("m").alias("v"))).distinct())
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Changes when an edge does: number of edges and the sum of their hashes."""
    h = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(h)).first())
