"""Explanation, learning-curve and two-dimensional decision-surface jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import explain as ex
from basketry.operators import kernels as kn
from basketry.operators import metrics as mt
from basketry.operators import models as md
from basketry.operators import neighbors as nb
from basketry.operators import preprocess as pp
from basketry.operators import ranking as rk
from basketry.operators import sampling as sp
from basketry.plans.context import StudyData
from basketry.plans.evaluation import with_noise
from basketry.plans.modeling import (
    LABEL,
    NEXT_CATEGORICAL,
    NEXT_NUMERIC,
    PAIR,
    REORDER_CATEGORICAL,
    REORDER_NUMERIC,
    TARGET,
    NextOrderSuite,
)
from basketry.plans.tuning import TunedClassifier
from basketry.session import model_rows, run_dir

EXPLAIN_ROWS = 3000


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of the least-squares regressor on up to 3,000 validation users."""
    suite = NextOrderSuite(StudyData(spark, data_dir))
    model = LinearRegression(regParam=0.0, standardization=False, solver="l-bfgs", maxIter=500).fit(suite.sparse_train)
    explained = sp.sample_rows(suite.val, EXPLAIN_ROWS, 42, ["user_id"], "explain")
    rows = suite.sparse.transform_array(explained, [F.col("user_id").alias("row_id")])
    return ex.linear_shap(rows, list(model.coefficients.toArray()), suite.sparse.feature_names())


KERNEL_ROWS = 200
KERNEL_BACKGROUND = 200


def kernel_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel SHAP of the RBF support vector regressor (no tree or linear structure)."""
    suite = NextOrderSuite(StudyData(spark, data_dir))
    rows = sp.sample_rows(suite.sparse_train, suite.svr_cap, 42, ["user_id"], "svr")
    rows = rows.select("user_id", vector_to_array("features").alias("features"), "label")
    fmap, coef, b = kn.rbf_svr(rows, suite.sparse.width, C=5.0, epsilon=1.0)
    bg = sp.sample_rows(rows, KERNEL_BACKGROUND, 42, ["user_id"], "background").select("features").toPandas()
    background = np.stack(bg["features"].to_numpy()) if len(bg) else np.zeros((1, suite.sparse.width))
    val = suite.sparse_val.select(F.col("user_id").alias("row_id"), vector_to_array("features").alias("features"))
    explained = sp.sample_rows(val, KERNEL_ROWS, 42, ["row_id"], "explain")

    def predict(df: DataFrame) -> DataFrame:
        return kn.linear_predict(fmap, df, ["row_id", "mask_id"], coef, b).withColumnRenamed("prediction", "score")

    return ex.kernel_shap(spark, explained, background, predict, suite.sparse.feature_names(), 200, 42)


def learning_curve(spark: SparkSession, data_dir: str, fractions=(0.1, 0.3, 0.5, 1.0), cap: int = 300_000) -> DataFrame:
    """Validation MAE of the baseline regressor refitted on nested training prefixes."""
    suite = NextOrderSuite(StudyData(spark, data_dir))
    train = model_rows(sp.sample_rows(suite.train, cap, 42, ["user_id"], "curve"))
    ordered = model_rows(rk.positions(sp.hashed(train, 42, "curve_order", ["user_id"]), [rk.HASH, "user_id"]))
    n = ordered.count()
    out = []
    for f in fractions:
        m = int(f * n)
        part = ordered.filter(F.col("_pos") < m).drop(rk.HASH, rk.BUCKET, "_pos")
        if m == 0:
            out.append((float(f), 0, None))
            continue
        recipe = pp.Recipe.fit(part, NEXT_NUMERIC, NEXT_CATEGORICAL, "sparse_b")
        keep = ["user_id", F.col(TARGET).cast("double").alias("label")]
        model = LinearRegression(regParam=0.0, standardization=False, solver="l-bfgs", maxIter=500).fit(
            recipe.transform(part, keep)
        )
        pred = model.transform(recipe.transform(suite.val, keep))
        mae = mt.regression_metrics(pred, "label", "prediction").first()["mae"]
        out.append((float(f), m, None if mae is None else float(mae)))
    return spark.createDataFrame(out, "fraction double, rows bigint, mae double")


# -- two-dimensional projection and decision surfaces ---------------------------


def gram_matrix(rows: DataFrame, d: int, features: str = "features") -> np.ndarray:
    """X^T X summed over partitions: each task emits its d x d partial sums."""

    def partial(batches):
        acc = np.zeros((d, d))
        for pdf in batches:
            if len(pdf):
                X = np.stack(pdf[features].to_numpy()).astype(float)
                acc += X.T @ X
        i, j = np.indices((d, d))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": acc.ravel()})

    sums = rows.select(features).mapInPandas(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    G = np.zeros((d, d))
    for r in sums.collect():
        G[r["i"], r["j"]] = r["v"]
    return G


def top_right_singular_vectors(G: np.ndarray, k: int = 2) -> np.ndarray:
    """Leading eigenvectors of the Gram matrix, each signed so its largest entry is positive."""
    vals, vecs = np.linalg.eigh(G)
    order = np.argsort(vals)[::-1][:k]
    V = vecs[:, order]
    for c in range(V.shape[1]):
        if V[np.argmax(np.abs(V[:, c])), c] < 0:
            V[:, c] = -V[:, c]
    return V


def svd_projection(s: StudyData) -> DataFrame:
    t = TunedClassifier(s)
    cols = list(dict.fromkeys([*PAIR, *REORDER_NUMERIC, *REORDER_CATEGORICAL, LABEL]))
    sample = sp.balanced_sample(s.reorder.select(*cols), LABEL, PAIR, 8000, 42)
    rows = model_rows(t.recipe.transform_array(sample, [*PAIR, LABEL]))
    d = t.recipe.width
    V = top_right_singular_vectors(gram_matrix(rows, d), 2)
    x = F.col("features")
    proj = [sum((x[j] * F.lit(float(V[j, c])) for j in range(d)), F.lit(0.0)) for c in range(2)]
    return rows.select(*PAIR, LABEL, proj[0].alias("x1"), proj[1].alias("x2"))


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    return svd_projection(StudyData(spark, data_dir))


def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF support vector classifier on the two-dimensional projection: rows with margin and class."""
    pts = model_rows(svd_projection(StudyData(spark, data_dir)))
    train = pts.select(F.array("x1", "x2").alias("features"), F.col(LABEL).cast("double").alias("label"))
    fmap, model = kn.rbf_svm(train, 2, C=1.0)
    scored = model.transform(fmap.transform(pts.select(*PAIR, LABEL, F.array("x1", "x2").alias("features")), [*PAIR, LABEL]))
    return scored.select(
        *PAIR, LABEL, vector_to_array("rawPrediction")[1].alias("margin"), F.col("prediction").cast("int").alias("prediction")
    )


def decision_surface(spark: SparkSession, data_dir: str, grid_n: int = 250) -> DataFrame:
    """Class of every point of a grid_n x grid_n grid for five classifiers fitted on the projection."""
    pts = model_rows(svd_projection(StudyData(spark, data_dir)))
    lo1, hi1, lo2, hi2, n = pts.agg(F.min("x1"), F.max("x1"), F.min("x2"), F.max("x2"), F.count(F.lit(1))).first()
    gx0, gx1, gy0, gy1 = lo1 - 1.0, hi1 + 1.0, lo2 - 1.0, hi2 + 1.0
    step_x = (gx1 - gx0) / (grid_n - 1)
    step_y = (gy1 - gy0) / (grid_n - 1)
    grid = spark.range(grid_n * grid_n).select(
        F.col("id"),
        (F.lit(gx0) + (F.col("id") / grid_n).cast("int") * F.lit(step_x)).alias("gx"),
        (F.lit(gy0) + (F.col("id") % grid_n) * F.lit(step_y)).alias("gy"),
    )
    grid_vec = grid.select("id", "gx", "gy", array_to_vector(F.array("gx", "gy")).alias("features"))
    train = pts.select(array_to_vector(F.array("x1", "x2")).alias("features"), F.col(LABEL).cast("double").alias("label"))
    reg = 1.0 / max(n, 1)
    out = []
    for name, est in (
        ("logistic_regression", LogisticRegression(regParam=reg, standardization=False, maxIter=500)),
        ("linear_svm", LinearSVC(regParam=reg, standardization=False, maxIter=500)),
        ("tree_classifier", DecisionTreeClassifier(maxDepth=8, seed=42)),
    ):
        m = est.fit(train)
        out.append(m.transform(grid_vec).select(F.lit(name).alias("model"), "gx", "gy", F.col("prediction").cast("int").alias("prediction")))
    arr_train = pts.select(F.array("x1", "x2").alias("features"), F.col(LABEL).cast("double").alias("label"))
    fmap, svm = kn.rbf_svm(arr_train, 2, C=1.0)
    g_arr = grid.select("id", "gx", "gy", F.array("gx", "gy").alias("features"))
    out.append(
        svm.transform(fmap.transform(g_arr, ["gx", "gy"])).select(
            F.lit("rbf_svm").alias("model"), "gx", "gy", F.col("prediction").cast("int").alias("prediction")
        )
    )
    knn_train = pts.select(*PAIR, F.array("x1", "x2").alias("features"), F.col(LABEL).cast("double").alias("value"))
    votes = nb.knn_average(knn_train, g_arr.select("id", "features"), 25, PAIR, ["id"])
    out.append(
        votes.join(grid, "id").select(
            F.lit("knn_classifier").alias("model"), "gx", "gy", (F.col("score") > 0.5).cast("int").alias("prediction")
        )
    )
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res
