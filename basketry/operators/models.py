"""Model families for reorder classification and days-to-next-order regression.

Linear models, trees and boosting are MLlib estimators (the support vector machine,
whose squared hinge MLlib lacks, is ``operators.hinge``; forests, whose trees have no depth
limit, are ``operators.forest``) set up to the
same objective as the study's: penalties are rescaled to MLlib's
normalisation (its loss is a weighted mean, the study's a weighted sum) and
``standardization`` is off because the recipes have scaled already.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import Binarizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.hinge import SquaredHingeSVM

EARLY_STOP_ROWS = 10_000
#: Boosting rounds between checkpoints, each of which writes the errors of all rows.
CHECKPOINT_ROUNDS = 40

CLASSIFIERS = [
    "logistic_regression",
    "sgd_logistic",
    "linear_svm",
    "bernoulli_nb",
    "knn_classifier",
    "tree_classifier",
    "forest_classifier",
    "boosted_classifier",
]
HEAVY_CLASSIFIERS = {"knn_classifier", "tree_classifier", "forest_classifier", "boosted_classifier"}
REGRESSORS = [
    "linear_regression",
    "ridge_regression",
    "lasso_regression",
    "knn_regressor",
    "tree_regressor",
    "forest_regressor",
    "boosted_regressor",
    "rbf_svr",
]


def balanced_weights(df: DataFrame, label: str = "label", weight: str = "weight") -> tuple[DataFrame, float]:
    """Add n / (classes x class size) weights; returns the frame and the weight total."""
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    w = None
    for c, m in counts.items():
        cond = F.col(label) == F.lit(c)
        v = F.lit(n / (k * m))
        w = F.when(cond, v) if w is None else w.when(cond, v)
    return df.withColumn(weight, w.otherwise(F.lit(1.0)) if w is not None else F.lit(1.0)), float(n)


def classifier(name: str, n_weight: float, n_rows: int, seed: int = 42, weighted: bool = True, **kw):
    """An unfitted estimator for ``name`` with the study's settings."""
    wcol = {"weightCol": "weight"} if weighted else {}
    c_reg = 1.0 / (kw.get("C", 1.0) * max(n_weight, 1.0))
    if name == "logistic_regression":
        return LogisticRegression(
            regParam=c_reg, elasticNetParam=0.0, standardization=False, maxIter=kw.get("max_iter", 1000), tol=1e-6, **wcol
        )
    if name == "sgd_logistic":
        return LogisticRegression(regParam=kw.get("alpha", 1e-4), elasticNetParam=0.0, standardization=False, maxIter=300, **wcol)
    if name == "linear_svm":
        return SquaredHingeSVM(kw.get("C", 1.0))
    if name == "bernoulli_nb":
        return Pipeline(
            stages=[
                Binarizer(threshold=0.0, inputCol="features", outputCol="_bin"),
                NaiveBayes(featuresCol="_bin", modelType="bernoulli", smoothing=1.0),
            ]
        )
    if name == "tree_classifier":
        return DecisionTreeClassifier(maxDepth=kw.get("max_depth", 12), impurity="gini", seed=seed, **wcol)
    if name == "boosted_classifier":
        return GBTClassifier(**boosting_params(n_rows, seed, **kw))
    raise KeyError(name)


def boosting_params(
    n_rows: int,
    seed: int = 42,
    max_iter: int = 100,
    learning_rate: float = 0.1,
    max_depth: int | None = 5,
    min_samples_leaf: int = 20,
    l2_regularization: float = 0.0,
    **_,
) -> dict:
    """MLlib boosting settings: 31 leaves map to depth 5; early stopping on a 10% part above 10,000 rows."""
    if l2_regularization:
        raise ValueError("MLlib boosting has no leaf L2 penalty; only l2_regularization=0 is supported")
    p = dict(
        maxIter=max_iter,
        stepSize=learning_rate,
        maxDepth=5 if max_depth is None else max_depth,
        minInstancesPerNode=min_samples_leaf,
        maxBins=255,
        checkpointInterval=CHECKPOINT_ROUNDS,
        seed=seed,
    )
    if n_rows > EARLY_STOP_ROWS:
        p["validationIndicatorCol"] = "_is_val"
        p["validationTol"] = 1e-7
    return p


def boosting_setting(
    max_iter: int = 100,
    learning_rate: float = 0.1,
    max_depth: int | None = None,
    min_samples_leaf: int = 20,
    l2_regularization: float = 0.0,
) -> dict:
    """Settings of ``operators.boosting`` for the suites' boosted trees."""
    return dict(
        max_iter=max_iter,
        learning_rate=learning_rate,
        max_depth=max_depth,
        min_samples_leaf=min_samples_leaf,
        l2_regularization=l2_regularization,
    )


def boosting_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Rows with an array of features and ``fold`` 1 for the early-stopping part above 10,000 rows."""
    fold = F.col("_is_val").cast("int") if n_rows > EARLY_STOP_ROWS else F.lit(0)
    return df.select(vector_to_array("features").alias("features"), "label", fold.alias("fold"))


def with_validation_indicator(df: DataFrame, key_cols: list[str], seed: int = 42) -> DataFrame:
    """Mark a repeatable 10% of rows as the boosting early-stopping part."""
    from basketry.functions.columns import unit_uniform

    return df.withColumn("_is_val", unit_uniform(seed, "early_stop", *key_cols) < F.lit(0.1))


def regressor(name: str, n_rows: int, y_std: float = 1.0, seed: int = 42, **kw):
    if name == "linear_regression":
        return LinearRegression(regParam=0.0, standardization=False, solver="l-bfgs", maxIter=500, tol=1e-10)
    if name == "ridge_regression":
        alpha = kw.get("alpha", 1.0)
        return LinearRegression(
            regParam=alpha * y_std / max(n_rows, 1), elasticNetParam=0.0, standardization=False, solver="normal"
        )
    if name == "lasso_regression":
        return LinearRegression(
            regParam=kw.get("alpha", 0.001), elasticNetParam=1.0, standardization=False, maxIter=1000, tol=1e-10
        )
    if name == "tree_regressor":
        return DecisionTreeRegressor(maxDepth=kw.get("max_depth", 12), seed=seed)
    if name == "boosted_regressor":
        return GBTRegressor(lossType="squared", **boosting_params(n_rows, seed, **kw))
    raise KeyError(name)


def naive_bayes_score(model, class_rows: dict[float, int]) -> F.Column:
    """Class-1 probability of a two-class naive Bayes model whose priors are the class shares.

    MLlib smooths the priors too; the margin is corrected by the difference.
    """
    raw, smoothed = vector_to_array("rawPrediction"), model.pi.toArray()
    log_odds = math.log(class_rows[1.0] / class_rows[0.0]) - float(smoothed[1] - smoothed[0])
    return 1 / (1 + F.exp(raw[0] - raw[1] - log_odds))


def score_column(scored: DataFrame) -> tuple[F.Column, str]:
    """Class-1 probability, else the class-1 margin, else the prediction."""
    if "probability" in scored.columns:
        return vector_to_array("probability")[1], "probability"
    if "rawPrediction" in scored.columns:
        return vector_to_array("rawPrediction")[1], "margin"
    return F.col("prediction").cast("double"), "prediction"


def score_rows(model, rows: DataFrame, keys: list[str]) -> DataFrame:
    """keys, ``score`` and ``source`` for every row, from a fitted model."""
    out = model.transform(rows)
    score, source = score_column(out)
    return out.select(*keys, score.alias("score"), F.lit(source).alias("source"))
