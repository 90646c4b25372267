"""Random forests: splits against brute force, and forests in Spark against trees in one process."""

import numpy as np
import pytest

from basketry.operators import forest as fo
from basketry.operators.boosting import bin_edges


def made_rows(n, seed=0):
    """Made up for the test: three features, one of few values, labels they shape and weights."""
    rng = np.random.default_rng(seed)
    x = np.stack([rng.integers(0, 90, n), rng.integers(0, 3, n), rng.integers(0, 20, n)], 1).astype(np.uint8)
    return x, (x[:, 0] + 30 * x[:, 1] + rng.normal(0, 20, n) > 70).astype(float), np.where(x[:, 2] > 9, 2.0, 1.0)


def gini(label, weight):
    share = np.average(label, weights=weight)
    return 2 * share * (1 - share) * weight.sum()


def test_every_split_leaves_the_least_impurity():
    x, label, weight = made_rows(200)
    left, feature, cut, value = fo.grow(x, label, weight, 3, np.random.default_rng(1))
    drawn = np.bincount(np.random.default_rng(1).integers(0, 200, 200), minlength=200)
    rows = {0: np.flatnonzero(drawn)}
    w = drawn * weight
    for node in range(len(left)):
        at = rows[node]
        assert value[node] == pytest.approx(np.average(label[at], weights=w[at]))
        after = {}
        for f in range(3):
            for c in np.unique(x[at, f])[:-1]:
                sides = at[x[at, f] <= c], at[x[at, f] > c]
                after[f, c] = sum(gini(label[s], w[s]) for s in sides)
        if left[node] < 0:
            assert not after or min(after.values()) == pytest.approx(gini(label[at], w[at]), abs=1e-6)
            continue
        assert after[feature[node], cut[node]] == pytest.approx(min(after.values()), abs=1e-9)
        low = x[at, feature[node]] <= cut[node]
        rows[left[node]], rows[left[node] + 1] = at[low], at[~low]
    assert np.isin(value[left < 0], [0, 1]).mean() > 0.9  # no depth limit stopped it


def test_forest_in_spark_is_the_mean_of_its_trees(spark):
    x, label, weight = made_rows(300)
    schema = "id long, features array<double>, label double, weight double"
    rows = spark.createDataFrame([(i, x[i].astype(float).tolist(), float(label[i]), float(weight[i])) for i in range(300)], schema)
    train, asked = rows.coalesce(1), rows.repartition(3)
    got = {r.id: r.prediction for r in fo.predict(train, asked, ["id"], 50, 2).collect()}
    x = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(bin_edges(rows, 3))], 1).astype(np.uint8)
    trees = [fo.grow(x, label, weight, 2, np.random.default_rng([42, t])) for t in range(50)]
    want = np.mean([fo.apply_tree(t, x) for t in trees], 0)
    assert len(got) == 300
    assert np.allclose([got[i] for i in range(300)], want)
