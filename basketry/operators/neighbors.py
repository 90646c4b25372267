"""Exact k-nearest-neighbour averages that visit only blocks which can hold a neighbour.

Training rows are grouped around centres, each row with its nearest one.  A query first meets
the group of its own nearest centre, which bounds the distance of its k-th neighbour.  By the
triangle inequality no row of another group is nearer than the distance to its centre less the
group's radius, so only groups within the bound are met in a second step.

Groups are cut into blocks of about ``BLOCK_ROWS`` rows, and the queries that meet a block into
portions of the same size, so that no task holds more than two such parts, however the rows
crowd together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import stored

BLOCK_ROWS, MOST_CENTRES = 4096, 2048
#: Distances are rounded differently from bounds; bounds are widened by this share.
SLACK = 1e-6
PAIRS_AT_ONCE = 200_000


def _matrix(features: pd.Series, width: int) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(np.float64) if len(features) else np.empty((0, width))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2.0 * a @ b.T, 0.0)


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + list(more))


def _nearest_centre(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Rows with their nearest centre ``_c`` and its distance ``_d``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            d2 = _squared_distances(_matrix(pdf["features"], centres.shape[1]), centres)
            yield pdf.assign(_c=d2.argmin(1).astype(np.int32), _d=np.sqrt(d2.min(1)))

    return rows.mapInPandas(run, _schema(rows, "_c int", "_d double"))


def other_groups(queries: DataFrame, centres: np.ndarray, radius: np.ndarray) -> DataFrame:
    """One row for each further group ``_c`` that may hold a row within the query's ``_bound``.

    ``radius`` is negative for centres without rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            d = np.sqrt(_squared_distances(_matrix(pdf["features"], centres.shape[1]), centres))
            near = (d - radius <= pdf["_bound"].to_numpy()[:, None] + SLACK * (1 + d)) & (radius >= 0)
            near[np.arange(len(pdf)), pdf["_c"].to_numpy()] = False
            row, group = np.nonzero(near)
            yield pdf.iloc[row].assign(_c=group.astype(np.int32))

    return queries.mapInPandas(run, _schema(queries))


def _local_nearest(k: int, query_keys: list[str], train_keys: list[str]):
    """The k nearest rows of one block for each query of one portion; ties go to the smaller key.

    Rows further than the query's ``_bound`` cannot be among its neighbours and are left out.
    """

    def run(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame({c: [] for c in [f"q_{c}" for c in query_keys] + ["dist", "value"] + [f"n_{c}" for c in train_keys]})
        t = t.sort_values(train_keys, ignore_index=True)
        queries, rows = _matrix(q["features"], 0), _matrix(t["features"], 0)
        bound, kk = q["_bound"].to_numpy(), min(k, len(rows))
        at, neighbour, dist = [], [], []
        step = max(1, 4_000_000 // len(rows))
        for s in range(0, len(queries), step):
            part = queries[s : s + step]
            d2 = _squared_distances(part, rows)
            rounding = 1e-12 * ((part**2).sum(1) + (rows**2).sum(1).max())
            limit = (bound[s : s + step] * (1 + SLACK)) ** 2 + rounding
            full = np.flatnonzero((d2 <= limit[:, None]).sum(1) > kk)
            limit[full] = np.minimum(limit[full], np.partition(d2[full], kk - 1, axis=1)[:, kk - 1] + rounding[full])
            i, near = np.nonzero(d2 <= limit[:, None])
            pieces = [slice(p, p + PAIRS_AT_ONCE) for p in range(0, len(i), PAIRS_AT_ONCE)]
            exact = np.concatenate([np.zeros(0), *[np.sqrt(((rows[near[p]] - part[i[p]]) ** 2).sum(1)) for p in pieces]])
            order = np.lexsort((near, exact, i))
            i, near, exact = i[order], near[order], exact[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < kk
            at.append(i[first] + s)
            neighbour.append(near[first])
            dist.append(exact[first])
        at, neighbour = np.concatenate(at), np.concatenate(neighbour)
        out = {f"q_{c}": q[c].to_numpy()[at] for c in query_keys}
        out |= {"dist": np.concatenate(dist), "value": t["value"].to_numpy(dtype=float)[neighbour]}
        return pd.DataFrame(out | {f"n_{c}": t[c].to_numpy()[neighbour] for c in train_keys})

    return run


def knn_average(train: DataFrame, query: DataFrame, k: int, train_keys: list[str], query_keys: list[str]) -> DataFrame:
    """Mean ``value`` of each query row's k nearest training rows (Euclidean).

    ``train`` has ``train_keys``, ``features`` (array<double>) and ``value``;
    ``query`` has ``query_keys`` and ``features``.  Ties at the k-th distance
    go to the smaller training key.  Returns ``query_keys`` + ``score``; without
    training rows that is empty.
    """
    n_centres = min(MOST_CENTRES, math.ceil(train.count() / BLOCK_ROWS))
    if n_centres == 0:
        return query.select(*query_keys, F.lit(None).cast("double").alias("score")).limit(0)
    picked = train.orderBy(F.xxhash64(*train_keys), *train_keys).limit(n_centres).select("features").collect()
    centres = np.array([r["features"] for r in picked], dtype=np.float64)

    rows = stored(_nearest_centre(train.select(*train_keys, "features", "value"), centres))
    groups = rows.groupBy("_c").agg(F.max("_d").alias("r"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_blocks"))
    groups = groups.collect()  # at most MOST_CENTRES rows
    radius = np.full(n_centres, -1.0)
    radius[[g["_c"] for g in groups]] = [g["r"] for g in groups]
    n_blocks = F.get(F.array(*[F.lit(next((g["_blocks"] for g in groups if g["_c"] == c), 0)) for c in range(n_centres)]), F.col("_c"))
    blocks = rows.withColumn("_b", F.pmod(F.xxhash64(*train_keys), n_blocks).cast("int")).drop("_d")

    types = {f.name: f.dataType.simpleString() for df in (train, query) for f in df.schema.fields}
    schema = ", ".join(
        [f"q_{c} {types[c]}" for c in query_keys] + ["dist double", "value double"] + [f"n_{c} {types[c]}" for c in train_keys]
    )
    by_query = Window.partitionBy(*[f"q_{c}" for c in query_keys]).orderBy("dist", *[f"n_{c}" for c in train_keys])

    def nearest(found: DataFrame) -> DataFrame:
        return found.withColumn("_r", F.row_number().over(by_query)).filter(F.col("_r") <= k).drop("_r")

    def meet(visits: DataFrame) -> DataFrame:
        """Neighbours of queries in the groups ``_c`` that they visit."""
        portions = visits.groupBy("_c").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_portions"))
        portions = F.broadcast(portions)  # at most MOST_CENTRES rows
        portion = F.pmod(F.xxhash64(*query_keys), F.col("_portions")).cast("int")
        q = visits.join(portions, "_c").withColumn("_p", portion)
        q = q.select(*query_keys, "features", "_bound", "_c", "_p", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("_b"))
        t = blocks.join(portions, "_c").withColumn("_p", F.explode(F.sequence(F.lit(0), F.col("_portions") - 1)))
        place = ["_c", "_b", "_p"]
        both = q.groupBy(*place).cogroup(t.drop("_portions").groupBy(*place))
        return both.applyInPandas(_local_nearest(k, query_keys, train_keys), schema)

    queries = _nearest_centre(query.select(*query_keys, "features"), centres).drop("_d")
    best = nearest(meet(queries.withColumn("_bound", F.lit(math.inf))))
    if n_centres > 1:
        best = stored(best)
        furthest = best.groupBy(*[F.col(f"q_{c}").alias(c) for c in query_keys]).agg(
            F.when(F.count(F.lit(1)) == k, F.max("dist")).otherwise(F.lit(math.inf)).alias("_bound")
        )
        best = nearest(best.unionByName(meet(stored(other_groups(queries.join(furthest, query_keys), centres, radius)))))
    return best.groupBy(*[F.col(f"q_{c}").alias(c) for c in query_keys]).agg(F.avg("value").alias("score"))
