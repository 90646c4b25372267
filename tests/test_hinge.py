"""The squared-hinge machine against its optimality condition."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from basketry.operators.hinge import SquaredHingeSVM


def rows_of(spark, X, y, c):
    rows = [(Vectors.dense(x), float(t), float(w)) for x, t, w in zip(X, y, c)]
    return spark.createDataFrame(rows, ["features", "label", "weight"])


@pytest.mark.parametrize("C", [0.01, 1.0, 100.0])
def test_slope_vanishes_at_the_solution(spark, C):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(400, 5)) * [1, 3, 0.1, 1, 0]  # one feature never varies
    y = (X[:, 0] - X[:, 1] + rng.normal(size=400) > 0.5).astype(float)
    c = np.where(y == 1, 2.0, 0.5)
    df = rows_of(spark, X, y, c).repartition(5)
    w = SquaredHingeSVM(C).fit(df).weights
    Z, s = np.column_stack([X, np.ones(400)]), 2 * y - 1
    short = np.maximum(0, 1 - s * (Z @ w))
    assert np.abs(w - 2 * C * Z.T @ (c * s * short)).max() < 1e-5 * max(1, C)


def test_margins_and_odd_rows(spark):
    one_class = rows_of(spark, [[1.0], [1.0], [2.0]], [1, 1, 1], [1, 1, 1])
    model = SquaredHingeSVM().fit(one_class)
    out = model.transform(one_class).collect()
    assert all(r.prediction == 1 and r.rawPrediction[1] == -r.rawPrediction[0] > 0 for r in out)
    assert model.transform(one_class.limit(0)).count() == 0
    with pytest.raises(ValueError):
        SquaredHingeSVM().fit(one_class.limit(0))
