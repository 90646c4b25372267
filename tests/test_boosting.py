"""Histogram boosting: splits against brute force, fits in Spark against fits in one process."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import boosting as bo
from basketry.operators import metrics as mt
from basketry.operators.explain import tree_predict

SETTING = {"learning_rate": 0.1, "max_depth": None, "max_iter": 6, "min_samples_leaf": 5, "l2_regularization": 0.5}


def made_rows(n, seed=0):
    """Made up for the test: three features, one of few values, and a label they shape."""
    rng = np.random.default_rng(seed)
    x = np.stack([rng.normal(size=n).round(2), rng.integers(0, 7, n), rng.exponential(size=n).round(1)], 1)
    return x, 3 * (x[:, 0] > 0.3) + x[:, 1] + rng.normal(0, 0.5, n)


def best_split_by_brute_force(x, gradient, curvature, setting):
    l2, least = setting["l2_regularization"], setting["min_samples_leaf"]
    part = lambda rows: gradient[rows].sum() ** 2 / (curvature[rows].sum() + l2)
    best = (0.0, None, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= cut
            if min(low.sum(), (~low).sum()) >= least:
                gain = part(low) + part(~low) - part(np.ones(len(x), bool))
                best = max(best, (gain, -f, -cut)) if gain > best[0] + 1e-9 else best
    return best


@pytest.mark.parametrize("loss", [bo.squared, bo.logistic])
def test_every_split_is_the_best_one(loss):
    x, y = made_rows(300)
    y = (y > 4).astype(float) if loss is bo.logistic else y
    edges = [np.unique(x[:, f]) for f in range(3)]
    bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1).astype(np.uint8)
    fit = bo.Fit(bins, y, np.zeros(300, bool), loss, SETTING)
    gradient, curvature = loss(y, fit.margin)
    tree, rows = fit.grow(), {0: np.arange(300)}
    assert tree["left"].count(-1) <= bo.MOST_LEAVES
    for node, (left, right, feature, cut) in enumerate(zip(*(tree[k] for k in ("left", "right", "feature", "threshold")))):
        at = rows[node]
        gain, *_ = best_split_by_brute_force(x[at], gradient[at], curvature[at], SETTING)
        want = -0.1 * gradient[at].sum() / (curvature[at].sum() + 0.5)
        assert tree["value"][node] == pytest.approx(want) and tree["cover"][node] == len(at)
        if left < 0:
            assert gain == 0 or tree["left"].count(-1) == bo.MOST_LEAVES
            continue
        low = x[at, feature] <= edges[feature][cut]
        rows[left], rows[right] = at[low], at[~low]
        part = lambda r: gradient[r].sum() ** 2 / (curvature[r].sum() + 0.5)
        assert part(rows[left]) + part(rows[right]) - part(at) == pytest.approx(gain)


def test_depth_limit():
    x, y = made_rows(400)
    fit = bo.Fit((x * 10 + 100).astype(np.uint8), y, np.zeros(400, bool), bo.squared, SETTING | {"max_depth": 2})
    assert fit.grow()["left"].count(-1) == 4


def test_search_in_spark_equals_fits_in_one_process(spark):
    x, y = made_rows(500)
    fold = np.arange(500) % 3
    rows = spark.createDataFrame([(a.tolist(), float(b), int(f)) for a, b, f in zip(x, y, fold)], "features array<double>, label double, fold int")
    edges = bo.bin_edges(rows, 3)
    bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1).astype(np.uint8)
    settings = [SETTING, SETTING | {"max_iter": 2}, SETTING | {"max_depth": 1}]
    blocks = bo.pack(rows.repartition(4), edges)
    got = bo.fold_scores(blocks, 3, settings, [0, 1, 2], bo.squared, bo.mean_absolute_error)
    for s, scores in zip(settings, got, strict=True):
        for f, score in enumerate(scores):
            fit = bo.Fit(bins, y, fold == f, bo.squared, s)
            for _ in range(s["max_iter"]):
                fit.grow()
            assert score == pytest.approx(np.abs(y - fit.margin)[fold == f].mean())

    trees = bo.read_trees(bo.fit_trees(blocks, edges, SETTING, bo.squared))
    fit = bo.Fit(bins, y, np.zeros(500, bool), bo.squared, SETTING)
    for _ in range(6):
        fit.grow()
    assert len(trees) == 7 and np.allclose(sum(tree_predict(t, x) for t in trees), fit.margin)
    scored = bo.predict(rows.withColumn("id", F.monotonically_increasing_id()), trees, ["id", "label"]).orderBy("id")
    assert np.allclose([r.margin for r in scored.collect()], fit.margin)


def test_average_precision_equals_the_distributed_one(spark):
    rng = np.random.default_rng(3)
    label, score = rng.integers(0, 2, 300).astype(float), rng.integers(0, 40, 300) / 40
    rows = spark.createDataFrame(list(zip(label.tolist(), score.tolist())), "label double, score double")
    want = mt.average_precision(mt.scored_rows(rows, "label", "score")).first()["average_precision"]
    assert bo.average_precision(label, score) == pytest.approx(want)
    assert bo.average_precision(np.zeros(3), np.ones(3)) == 0


def test_growth_stops_when_watched_rows_gain_nothing(spark):
    rng = np.random.default_rng(3)  # labels made up without any pattern
    rows = [([float(x)], float(y), i % 4 == 0) for i, (x, y) in enumerate(zip(rng.random(600), rng.integers(0, 2, 600)))]
    train = spark.createDataFrame(rows, "features array<double>, label double, held boolean").withColumn("fold", F.col("held").cast("int"))
    edges = bo.bin_edges(train, 1)
    setting = dict(max_iter=200, learning_rate=0.3, max_depth=None, min_samples_leaf=5, l2_regularization=0.0)
    trees = bo.fit_trees(bo.pack(train, edges), edges, setting, bo.logistic, watched=1)
    n, covered = trees.agg(F.count_distinct("tree"), F.max("cover")).first()
    assert bo.PATIENCE < n < 100 and covered == 450
