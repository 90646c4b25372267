"""Nearest neighbours against direct distances."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.operators import neighbors as nb

TRAIN, QUERY = "a long, b long, features array<double>, value double", "id long, features array<double>"


def made_points(n, seed):
    """Made up for the test: clusters far apart, many equal points, and a few on their own."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, (n, 1)) * 20.0 + rng.integers(0, 5, (n, 3))
    x[: n // 4] = [40.0, 42.0, 41.0]
    x[-3:] = rng.normal(0, 500, (3, 3))
    return x


def averages_by_brute_force(x, value, queries, k):
    out = {}
    for i, q in enumerate(queries):
        dist = np.sqrt(((x - q) ** 2).sum(1))
        out[i] = value[np.lexsort((np.arange(len(x)), dist))[:k]].mean()
    return out


@pytest.mark.parametrize(("n", "k"), [(900, 7), (900, 200), (5, 7), (1, 1)])
def test_averages_equal_direct_distances(spark, monkeypatch, n, k):
    monkeypatch.setattr(nb, "BLOCK_ROWS", 50)
    x, value, queries = made_points(n, 1) if n > 5 else np.eye(n, 3), np.arange(n) % 17.0, made_points(300, 2)
    train = spark.createDataFrame([(i // 10, i % 10, p.tolist(), float(v)) for i, (p, v) in enumerate(zip(x, value))], TRAIN)
    query = spark.createDataFrame([(i, q.tolist()) for i, q in enumerate(queries)], QUERY)
    got = {r.id: r.score for r in nb.knn_average(train, query, k, ["a", "b"], ["id"]).collect()}
    assert got == pytest.approx(averages_by_brute_force(x, value, queries, k))


def test_far_groups_are_skipped(spark):
    centres = np.array([[0.0, 0], [10, 0], [100, 0], [11, 0]])
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, [99.0, 0.0])], QUERY).withColumn("_c", F.col("id").cast("int") * 2 - 2)
    visits = nb.other_groups(queries.withColumn("_bound", F.lit(8.0)), centres, np.array([2.0, 2.0, 2.0, -1.0]))
    assert [(r.id, r._c) for r in visits.collect()] == [(1, 1)]


def test_no_training_rows(spark):
    query = spark.createDataFrame([(1, [0.0])], QUERY)
    assert nb.knn_average(spark.createDataFrame([], TRAIN), query, 3, ["a", "b"], ["id"]).count() == 0


def test_a_block_returns_only_rows_within_the_bound():
    rows = pd.DataFrame({"id": range(100), "features": [[float(i)] for i in range(100)], "value": 1.0})
    queries = pd.DataFrame({"id": [1, 2, 3], "features": [[10.2], [50.0], [-9.0]], "_bound": [1.0, np.inf, 5.0]})
    found = nb._local_nearest(3, ["id"], ["id"])(queries, rows)
    assert list(zip(found["q_id"], found["n_id"])) == [(1, 10), (1, 11), (2, 50), (2, 49), (2, 51)]
