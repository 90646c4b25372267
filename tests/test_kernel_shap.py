"""Kernel SHAP against brute-force Shapley values of a function with interactions."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators.explain import coalitions, kernel_shap


def value(x):
    return 2 * x[0] + x[1] * x[2] * x[3] + x[4] * x[5]


def shapley(x, background):
    d, phi = len(x), np.zeros(len(x))
    v = lambda s: np.mean([value([x[i] if i in s else b[i] for i in range(d)]) for b in background])
    for i in range(d):
        rest = [j for j in range(d) if j != i]
        for k in range(d):
            for s in combinations(rest, k):
                phi[i] += (v({*s, i}) - v(set(s))) / (d * math.comb(d - 1, k))
    return phi


@pytest.mark.parametrize(("budget", "error"), [(62, 1e-6), (56, 0.15)])
def test_shares_equal_shapley_values(spark, budget, error):
    x, background = [1.0, 1.0, 1.0, 1.0, 1.0, 1.0], np.zeros((1, 6))
    rows = spark.createDataFrame([(1, x)], "row_id long, features array<double>")
    f = F.col("features")
    predict = lambda df: df.withColumn("score", 2 * f[0] + f[1] * f[2] * f[3] + f[4] * f[5])
    got = kernel_shap(spark, rows, background, predict, list("abcdef"), budget).toPandas().set_index("feature").shap
    assert np.abs(got.loc[list("abcdef")].to_numpy() - shapley(x, background)).max() < error


def test_draws_carry_the_weight_of_their_sizes():
    masks, weights = coalitions(12, 100)
    sizes = masks.sum(axis=1)
    drawn = (sizes > 1) & (sizes < 11)
    assert len(masks) == 100 and weights[drawn].sum() == pytest.approx(sum(11 / (s * (12 - s)) for s in range(2, 11)))
