"""A linear support vector machine with squared hinge loss.

Minimises |w|^2 / 2 + C x sum of weight x max(0, 1 - y w.x)^2 with y = -1 or 1.  The intercept
is the weight of a further feature that is always 1, and is penalised like the others.

The loss is smooth with a piecewise constant curvature, so Newton's method ends after about ten
steps.  Each step is one pass over the rows: tasks add up slope and curvature of their rows,
Spark adds those of the tasks, and the driver solves a system as wide as the features.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


class SquaredHingeModel:
    """Weights of a fitted machine; the last one is the intercept."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with rawPrediction (the signed margin is its second value) and prediction."""
        w, b = self.weights[:-1], float(self.weights[-1])

        @pandas_udf("double")
        def margin(x: pd.Series) -> pd.Series:
            return pd.Series(np.stack(x.to_numpy()) @ w + b if len(x) else [], dtype="float64")

        scored = df.withColumn("_margin", margin(vector_to_array("features")))
        raw = array_to_vector(F.array(-F.col("_margin"), F.col("_margin")))
        return scored.withColumns(
            {"rawPrediction": raw, "prediction": (F.col("_margin") > 0).cast("double")}
        ).drop("_margin")


class SquaredHingeSVM:
    """Fits rows of a ``features`` vector, a ``label`` of 0 or 1 and, where given, a ``weight``."""

    def __init__(self, C: float = 1.0, max_steps: int = 50, tol: float = 1e-8):
        self.C, self.max_steps, self.tol = C, max_steps, tol

    def fit(self, df: DataFrame) -> SquaredHingeModel:
        weight = F.col("weight").cast("double") if "weight" in df.columns else F.lit(1.0)
        rows = df.select(
            vector_to_array("features").alias("x"), (2.0 * F.col("label") - 1.0).alias("y"), weight.alias("c")
        )
        first = rows.select(F.size("x")).first()
        if first is None:
            raise ValueError("there are no rows to fit")
        at, step, before = np.zeros(first[0] + 1), np.zeros(first[0] + 1), math.inf
        for _ in range(self.max_steps):
            loss, slope, curvature = self._sums(rows, at + step)
            if loss > before:  # too far: the loss is convex, so a shorter step lowers it
                if before - loss > -self.tol * before:
                    break
                step = step / 2
                continue
            at, gained, before = at + step, before - loss, loss
            if gained <= self.tol**2 * loss or np.abs(slope).max() <= self.tol * max(1.0, loss):
                break
            step = -np.linalg.solve(curvature, slope)
        return SquaredHingeModel(at)

    def _sums(self, rows: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The penalised loss at ``w`` with its slope and curvature."""
        k = len(w)

        def partial(batches):
            loss, slope, curvature = 0.0, np.zeros(k), np.zeros((k, k))
            for pdf in batches:
                if len(pdf):
                    X = np.column_stack([np.stack(pdf["x"].to_numpy()), np.ones(len(pdf))])
                    y, c = pdf["y"].to_numpy(), pdf["c"].to_numpy()
                    short = 1.0 - y * (X @ w)
                    near = short > 0  # the other rows lie beyond the margin and cost nothing
                    X, y, c, short = X[near], y[near], c[near], short[near]
                    loss += float(c @ short**2)
                    slope -= 2.0 * (X.T @ (c * y * short))
                    curvature += 2.0 * (X * c[:, None]).T @ X
            values = np.concatenate([[loss], slope, curvature.ravel()])
            yield pd.DataFrame({"i": np.arange(len(values), dtype="int32"), "v": values})

        sums = rows.mapInPandas(partial, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
        v = np.zeros(1 + k + k * k)
        v[sums["i"].to_numpy()] = self.C * sums["v"].to_numpy()
        return v[0] + w @ w / 2, v[1 : k + 1] + w, v[k + 1 :].reshape(k, k) + np.eye(k)
