"""RBF-kernel models through random Fourier features (Rahimi and Recht, 2007).

``z(x) = sqrt(2/D) cos(x W + b)`` with ``W ~ N(0, 2 gamma)`` and
``b ~ U(0, 2 pi)`` makes ``z(x) . z(y)`` approximate ``exp(-gamma |x-y|^2)``.
The map is a matrix product per Arrow batch (a pandas UDF over the feature
array): as a column expression it would be d x D multiply-adds, too large for
whole-stage code generation.  A linear MLlib model on ``z`` is then a
distributed, approximate kernel machine.  ``gamma`` defaults
to 1 / (d x Var(X)), the variance over every feature value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from basketry.session import model_rows


def scale_gamma(df: DataFrame, d: int, features: str = "features") -> float:
    """1 / (d x variance of all feature values) over the rows of ``df``."""
    s1 = F.aggregate(F.col(features), F.lit(0.0), lambda acc, x: acc + x)
    s2 = F.aggregate(F.col(features), F.lit(0.0), lambda acc, x: acc + x * x)
    r = df.agg(F.sum(s1).alias("s1"), F.sum(s2).alias("s2"), F.count(F.lit(1)).alias("n")).first()
    cells = max(1, r["n"] * d)
    var = r["s2"] / cells - (r["s1"] / cells) ** 2 if r["n"] else 0.0
    return 1.0 / (d * var) if var > 0 else 1.0


class FourierMap:
    """A fixed random feature map for an RBF kernel of width ``gamma``."""

    def __init__(self, d: int, gamma: float, n_components: int = 200, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.d, self.gamma, self.D = d, gamma, n_components
        self.W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, n_components))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)

    def features(self, features: str = "features") -> Column:
        """``z(x)`` of an array column, as an array column."""
        W, b, scale = self.W, self.b, math.sqrt(2.0 / self.D)

        @pandas_udf("array<double>")
        def fourier(x: pd.Series) -> pd.Series:
            X = np.stack(x.to_numpy()) if len(x) else np.zeros((0, W.shape[0]))
            return pd.Series(list(scale * np.cos(X @ W + b)))

        return fourier(F.col(features))

    def linear(self, coef, intercept: float, features: str = "features") -> Column:
        """``z(x) . coef + intercept`` of an array column, without materialising ``z``."""
        W, b = self.W, self.b
        w = math.sqrt(2.0 / self.D) * np.asarray(coef, dtype=float)

        @pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            X = np.stack(x.to_numpy()) if len(x) else np.zeros((0, W.shape[0]))
            return pd.Series(np.cos(X @ W + b) @ w + float(intercept))

        return predict(F.col(features))

    def transform(self, df: DataFrame, keep: list[str], features: str = "features", out: str = "features") -> DataFrame:
        return df.select(*keep, array_to_vector(self.features(features)).alias(out))


def rbf_svm(train: DataFrame, d: int, C: float = 1.0, n_components: int = 200, seed: int = 42, gamma: float | None = None):
    """Fit a hinge-loss linear SVM on random Fourier features; returns (map, model)."""
    gamma = gamma or scale_gamma(train, d)
    fmap = FourierMap(d, gamma, n_components, seed)
    rows = model_rows(fmap.transform(train, ["label"]))
    n = rows.count()
    model = LinearSVC(regParam=1.0 / (C * max(n, 1)), standardization=False, maxIter=500).fit(rows)
    return fmap, model


def rbf_svr(
    train: DataFrame,
    d: int,
    C: float = 5.0,
    epsilon: float = 1.0,
    n_components: int = 200,
    seed: int = 42,
    max_steps: int = 100,
    tol: float = 1e-5,
):
    """Epsilon-insensitive regression on Fourier features, by reweighted least squares.

    Minimises |w|^2 / 2 + C x sum of max(0, |e| - epsilon) over the errors e.  That loss is
    (|e - epsilon| + |e + epsilon|) / 2 - epsilon, and each absolute value lies below a
    parabola that touches it at the present error.  Every step solves the resulting ridge
    problem, whose sums come from one aggregate over the rows, and never raises the loss.
    Returns (map, coefficients over z, intercept).
    """
    fmap = FourierMap(d, scale_gamma(train, d), n_components, seed)
    rows = model_rows(train.select(fmap.features("features").alias("z"), F.col("label").cast("double").alias("y")))
    start = rows.agg(F.avg("y")).first()[0] or 0.0
    beta = np.append(np.zeros(n_components), start)
    penalty = np.diag(np.append(np.ones(n_components), 0.0))
    before = math.inf
    for _ in range(max_steps):
        lhs, rhs, loss = _tube_sums(rows, beta, epsilon)
        loss = C * loss + 0.5 * float(beta[:-1] @ beta[:-1])
        if before - loss <= tol * abs(loss):
            break
        before = loss
        beta = np.linalg.lstsq(penalty + 0.5 * C * lhs, 0.5 * C * rhs, rcond=None)[0]
    return fmap, beta[:-1], float(beta[-1])


def _tube_sums(rows: DataFrame, beta: np.ndarray, epsilon: float, smallest: float = 1e-4):
    """Weighted normal equations of one reweighting step and the present tube loss.

    Tasks send their sums as (position, value) rows, added up by Spark: the driver gets one
    matrix, whatever the number of rows.
    """
    k = len(beta)

    def partial(batches):
        lhs, rhs, loss = np.zeros((k, k)), np.zeros(k), 0.0
        for pdf in batches:
            if len(pdf):
                y = pdf["y"].to_numpy()
                Z = np.column_stack([np.stack(pdf["z"].to_numpy()), np.ones(len(y))])
                e = y - Z @ beta
                above, below = (1.0 / np.maximum(np.abs(e - s), smallest) for s in (epsilon, -epsilon))
                lhs += (Z * (above + below)[:, None]).T @ Z
                rhs += Z.T @ (above * (y - epsilon) + below * (y + epsilon))
                loss += np.maximum(np.abs(e) - epsilon, 0.0).sum()
        values = np.concatenate([lhs.ravel(), rhs, [loss]])
        yield pd.DataFrame({"i": np.arange(len(values), dtype="int32"), "v": values})

    sums = rows.mapInPandas(partial, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    v = np.zeros(k * k + k + 1)
    v[sums["i"].to_numpy()] = sums["v"].to_numpy()
    return v[: k * k].reshape(k, k), v[k * k : -1], float(v[-1])


def linear_predict(fmap: FourierMap, df: DataFrame, keep: list[str], coef, intercept: float) -> DataFrame:
    return df.select(*keep, fmap.linear(coef, intercept, "features").alias("prediction"))
