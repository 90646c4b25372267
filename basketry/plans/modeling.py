"""Model jobs: recipes, the classifier and regressor suites, leaderboards.

Each suite fits a recipe once per training set, materialises the assembled
training rows in the shared folder (every model reads them), and scores the
same validation rows with every model.  Leaderboard metrics come from one
union of all models' scores, grouped by model.
"""

from __future__ import annotations

import functools
import logging
import math
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import boosting as bo
from basketry.operators import datasets as ds
from basketry.operators import forest as fo
from basketry.operators import kernels as kn
from basketry.operators import metrics as mt
from basketry.operators import models as md
from basketry.operators import neighbors as nb
from basketry.operators import preprocess as pp
from basketry.operators import sampling as sp
from basketry.plans.context import StudyData
from basketry.session import model_rows

log = logging.getLogger(__name__)

PAIR = ["user_id", "product_id"]
LABEL = ds.REORDER_LABEL
TARGET = ds.NEXT_ORDER_TARGET
REORDER_NUMERIC = [c for c in ds.REORDER_COLUMNS if c not in ("aisle", "department")]
REORDER_CATEGORICAL = ["aisle", "department"]
NEXT_NUMERIC = ds.NEXT_ORDER_COLUMNS[:6]
NEXT_CATEGORICAL = ["order_dow", "order_hour_of_day"]
HEAVY_CAP = 200_000
SVR_CAP = 30_000

# How each classifier's score turns into a 0/1 prediction.
PREDICT_AT = {
    "logistic_regression": (">=", 0.5),
    "sgd_logistic": (">=", 0.5),
    "linear_svm": (">", 0.0),
}


def prediction_of(name: str, score: F.Column) -> F.Column:
    op, t = PREDICT_AT.get(name, (">", 0.5))
    return ((score >= t) if op == ">=" else (score > t)).cast("int")


class ReorderSuite:
    """Downsampled, stratified reorder rows and the recipes fitted on their training part."""

    def __init__(self, s: StudyData, heavy_cap: int = HEAVY_CAP):
        self.s = s
        self.heavy_cap = heavy_cap
        split = s.reorder_split
        self.train = split.filter(F.col("split") == "train")
        self.val = split.filter(F.col("split") == "validation")

    @cached_property
    def heavy_train(self) -> DataFrame:
        return model_rows(sp.sample_rows(self.train, self.heavy_cap, 42, PAIR, "heavy"))

    @cached_property
    def sparse(self) -> pp.Recipe:
        return pp.Recipe.fit(self.train, REORDER_NUMERIC, REORDER_CATEGORICAL, "sparse_a")

    @cached_property
    def dense(self) -> pp.Recipe:
        return pp.Recipe.fit(self.heavy_train, REORDER_NUMERIC, REORDER_CATEGORICAL, "dense")

    def _rows(self, recipe: pp.Recipe, df: DataFrame, array: bool = False) -> DataFrame:
        keep = [*PAIR, F.col(LABEL).cast("double").alias("label")]
        return recipe.transform_array(df, keep) if array else recipe.transform(df, keep)

    @cached_property
    def sparse_train(self) -> tuple[DataFrame, float]:
        rows, total = md.balanced_weights(self._rows(self.sparse, self.train))
        return model_rows(rows), total

    @cached_property
    def dense_train(self) -> tuple[DataFrame, float]:
        rows, total = md.balanced_weights(self._rows(self.dense, self.heavy_train))
        rows = md.with_validation_indicator(rows, PAIR)
        return model_rows(rows), total

    @cached_property
    def sparse_val(self) -> DataFrame:
        return model_rows(self._rows(self.sparse, self.val))

    @cached_property
    def dense_val(self) -> DataFrame:
        return model_rows(self._rows(self.dense, self.val))

    @cached_property
    def sizes(self) -> dict[str, int]:
        r = self.s.reorder_split.groupBy("split").count().collect()
        out = {x["split"]: int(x["count"]) for x in r}
        out["heavy_train"] = min(self.heavy_cap, out.get("train", 0))
        return out

    def prepare(self, names) -> None:
        """Build the rows that the models ``names`` share, before they are fitted side by side."""
        heavy = [n for n in names if n in md.HEAVY_CLASSIFIERS]
        shared = ["sizes", *["dense_train", "dense_val"] * bool(heavy), *["sparse_train", "sparse_val"] * (len(heavy) < len(names))]
        for rows in shared:
            getattr(self, rows)

    def train_size(self, name: str) -> str:
        if name in md.HEAVY_CLASSIFIERS:
            return f"sub_train({self.sizes['heavy_train']})"
        return f"full_train({self.sizes.get('train', 0)})"

    def fit(self, name: str, **kw):
        heavy = name in md.HEAVY_CLASSIFIERS
        rows, total = self.dense_train if heavy else self.sparse_train
        n = self.sizes["heavy_train"] if heavy else self.sizes.get("train", 0)
        weighted = name not in ("bernoulli_nb", "boosted_classifier")
        est = md.classifier(name, total, n, weighted=weighted, **kw)
        return est.fit(rows)

    def scores(self, name: str, **kw) -> DataFrame:
        """keys, label, score, source and prediction on the validation rows."""
        if name == "knn_classifier":
            train, _ = self.dense_train
            t = train.select(*PAIR, F.col("features"), F.col("label").alias("value"))
            t = t.withColumn("features", vector_to_array("features"))
            q = self.dense_val.withColumn("features", vector_to_array("features"))
            sc = nb.knn_average(t, q.select(*PAIR, "features"), kw.get("k", 15), PAIR, PAIR)
            out = q.select(*PAIR, "label").join(sc, PAIR, "left").withColumn("source", F.lit("probability"))
        elif name == "forest_classifier":
            t, q = (df.withColumn("features", vector_to_array("features")) for df in (self.dense_train[0], self.dense_val))
            tried = math.ceil(math.sqrt(self.dense.width))
            sc = fo.predict(t, q, [*PAIR, "label"], kw.get("n_trees", 120), tried)
            out = sc.withColumnRenamed("prediction", "score").withColumn("source", F.lit("probability"))
        elif name == "boosted_classifier":
            t = md.boosting_rows(self.dense_train[0], self.sizes["heavy_train"])
            q = self.dense_val.withColumn("features", vector_to_array("features"))
            sc = bo.fit_predict(t, q, [*PAIR, "label"], md.boosting_setting(**kw), bo.logistic)
            score = 1 / (1 + F.exp(-F.col("margin")))
            out = sc.select(*PAIR, "label", score.alias("score"), F.lit("probability").alias("source"))
        else:
            model = self.fit(name, **kw)
            val = self.dense_val if name in md.HEAVY_CLASSIFIERS else self.sparse_val
            scored = model.transform(val)
            score, source = md.score_column(scored)
            if name == "bernoulli_nb":
                counts = self.sparse_train[0].groupBy("label").count().collect()
                if len(counts) == 2:
                    score = md.naive_bayes_score(model.stages[-1], {r["label"]: r["count"] for r in counts})
            out = scored.select(*PAIR, "label", score.alias("score"), F.lit(source).alias("source"))
        return out.withColumn("prediction", prediction_of(name, F.col("score")))


class NextOrderSuite:
    """Randomly split next-order rows and the recipes fitted on their training part."""

    def __init__(self, s: StudyData, svr_cap: int = SVR_CAP):
        self.s = s
        self.svr_cap = svr_cap
        split = s.next_split
        self.train = split.filter(F.col("split") == "train")
        self.val = split.filter(F.col("split") == "validation")

    @cached_property
    def sparse(self) -> pp.Recipe:
        return pp.Recipe.fit(self.train, NEXT_NUMERIC, NEXT_CATEGORICAL, "sparse_b")

    @cached_property
    def dense(self) -> pp.Recipe:
        return pp.Recipe.fit(self.train, NEXT_NUMERIC, NEXT_CATEGORICAL, "dense")

    def _rows(self, recipe, df, array=False):
        keep = ["user_id", F.col(TARGET).cast("double").alias("label")]
        return recipe.transform_array(df, keep) if array else recipe.transform(df, keep)

    @cached_property
    def sparse_train(self) -> DataFrame:
        return model_rows(self._rows(self.sparse, self.train))

    @cached_property
    def dense_train(self) -> DataFrame:
        return model_rows(md.with_validation_indicator(self._rows(self.dense, self.train), ["user_id"]))

    @cached_property
    def sparse_val(self) -> DataFrame:
        return model_rows(self._rows(self.sparse, self.val))

    @cached_property
    def dense_val(self) -> DataFrame:
        return model_rows(self._rows(self.dense, self.val))

    @cached_property
    def sizes(self) -> dict[str, int]:
        r = self.s.next_split.groupBy("split").count().collect()
        out = {x["split"]: int(x["count"]) for x in r}
        out["svr_train"] = min(self.svr_cap, out.get("train", 0))
        return out

    def prepare(self) -> None:
        """Build the rows that the models share, before they are fitted side by side."""
        for rows in ("sizes", "sparse_train", "sparse_val", "dense_train", "dense_val"):
            getattr(self, rows)

    def train_size(self, name: str) -> str:
        if name == "rbf_svr":
            return f"sub_train({self.sizes['svr_train']})"
        return f"full_train({self.sizes.get('train', 0)})"

    def predictions(self, name: str, **kw) -> DataFrame:
        """user_id, actual and predicted on the validation users."""
        if name == "knn_regressor":
            t = self.sparse_train.select("user_id", vector_to_array("features").alias("features"), F.col("label").alias("value"))
            q = self.sparse_val.select("user_id", vector_to_array("features").alias("features"), "label")
            sc = nb.knn_average(t, q.select("user_id", "features"), kw.get("k", 25), ["user_id"], ["user_id"])
            out = q.select("user_id", "label").join(sc, "user_id", "left").withColumnRenamed("score", "prediction")
        elif name == "forest_regressor":
            t, q = (df.withColumn("features", vector_to_array("features")) for df in (self.sparse_train, self.sparse_val))
            t = t.withColumn("weight", F.lit(1.0))
            out = fo.predict(t, q, ["user_id", "label"], kw.get("n_trees", 200), self.sparse.width)
        elif name == "rbf_svr":
            rows = sp.sample_rows(self.sparse_train, self.svr_cap, 42, ["user_id"], "svr")
            rows = rows.select("user_id", vector_to_array("features").alias("features"), "label")
            fmap, coef, b = kn.rbf_svr(rows, self.sparse.width, C=5.0, epsilon=1.0)
            q = self.sparse_val.select("user_id", vector_to_array("features").alias("features"), "label")
            out = kn.linear_predict(fmap, q, ["user_id", "label"], coef, b)
        elif name == "boosted_regressor":
            t = md.boosting_rows(self.dense_train, self.sizes.get("train", 0))
            q = self.dense_val.withColumn("features", vector_to_array("features"))
            out = bo.fit_predict(t, q, ["user_id", "label"], md.boosting_setting(**kw), bo.squared)
            out = out.withColumnRenamed("margin", "prediction")
        else:
            rows = self.sparse_train
            y_std = rows.agg(F.stddev_pop("label")).first()[0] or 1.0
            out = md.regressor(name, self.sizes.get("train", 0), y_std, **kw).fit(rows).transform(self.sparse_val)
        return out.select("user_id", F.col("label").alias("actual"), F.col("prediction").cast("double").alias("predicted"))


# -- single-model jobs -------------------------------------------------------


def _classifier_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        out = ReorderSuite(StudyData(spark, data_dir)).scores(name)
        return out.select(*PAIR, "score", "prediction")

    job.__name__ = name
    job.__doc__ = f"Validation scores of the {name.replace('_', ' ')} on the reorder rows."
    return job


def _regressor_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return NextOrderSuite(StudyData(spark, data_dir)).predictions(name)

    job.__name__ = name
    job.__doc__ = f"Validation predictions of the {name.replace('_', ' ')} of days to next order."
    return job


logistic_regression = _classifier_job("logistic_regression")
sgd_logistic = _classifier_job("sgd_logistic")
linear_svm = _classifier_job("linear_svm")
bernoulli_nb = _classifier_job("bernoulli_nb")
knn_classifier = _classifier_job("knn_classifier")
tree_classifier = _classifier_job("tree_classifier")
forest_classifier = _classifier_job("forest_classifier")
boosted_classifier = _classifier_job("boosted_classifier")

linear_regression = _regressor_job("linear_regression")
ridge_regression = _regressor_job("ridge_regression")
lasso_regression = _regressor_job("lasso_regression")
knn_regressor = _regressor_job("knn_regressor")
tree_regressor = _regressor_job("tree_regressor")
forest_regressor = _regressor_job("forest_regressor")
boosted_regressor = _regressor_job("boosted_regressor")
rbf_svr = _regressor_job("rbf_svr")


def score_rows(spark: SparkSession, data_dir: str, model: str = "logistic_regression") -> DataFrame:
    """One score per validation row from a fitted classifier, with its source."""
    return ReorderSuite(StudyData(spark, data_dir)).scores(model).select(*PAIR, "score", "source")


# -- suites --------------------------------------------------------------------


def side_by_side(names: list[str], rows_of) -> tuple[DataFrame, list[str], list[str]]:
    """Union of ``rows_of(name)`` with a ``model`` column, the names that worked and those that failed.

    A fit is a long chain of small jobs, most of which leave cores idle, so the models are
    fitted at the same time.  Failing models are logged and skipped.
    """

    def attempt(name: str) -> DataFrame | Exception:
        try:
            return model_rows(rows_of(name).withColumn("model", F.lit(name)))
        except Exception as exc:
            log.warning("model %s failed and is left out: %s", name, exc)
            return exc

    with ThreadPoolExecutor(len(names)) as pool:
        found = dict(zip(names, pool.map(attempt, names)))
    failed = [n for n, rows in found.items() if isinstance(rows, Exception)]
    ok = [n for n in names if n not in failed]
    if not ok:
        raise found[failed[0]]
    return functools.reduce(DataFrame.unionByName, [found[n] for n in ok]), ok, failed


def classifier_scores(suite: ReorderSuite, names=md.CLASSIFIERS) -> tuple[DataFrame, list[str], list[str]]:
    """Union of every model's validation scores; failing models are logged and skipped."""
    suite.prepare(names)
    return side_by_side(list(names), suite.scores)


def classifier_leaderboard(spark: SparkSession, data_dir: str, names=md.CLASSIFIERS) -> DataFrame:
    suite = ReorderSuite(StudyData(spark, data_dir))
    scores, ok, _ = classifier_scores(suite, names)
    thr = mt.threshold_metrics_by(scores)
    areas = mt.areas_by(mt.model_scores(scores))
    sizes = spark.createDataFrame([(n, suite.train_size(n)) for n in ok], "model string, TrainSize string")
    board = thr.join(areas, "model").join(F.broadcast(sizes), "model")
    return board.select(
        F.col("model").alias("Model"),
        F.col("accuracy").alias("Accuracy"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1"),
        F.col("roc_auc").alias("ROC_AUC"),
        F.col("average_precision").alias("PR_AUC"),
        "TrainSize",
    ).orderBy(F.desc("PR_AUC"), "Model")


def curve_overlay(spark: SparkSession, data_dir: str, names=md.CLASSIFIERS) -> DataFrame:
    """ROC and PR areas and curve sizes of every classifier that scored."""
    suite = ReorderSuite(StudyData(spark, data_dir))
    scores, _, failed = classifier_scores(suite, names)
    if failed:
        log.warning("curve overlay leaves out failed models: %s", failed)
    return mt.areas_by(mt.model_scores(scores)).select(
        "model", "roc_auc", "average_precision", "roc_points", "pr_points"
    )


def overlay_curve_points(spark: SparkSession, data_dir: str, names=md.CLASSIFIERS) -> DataFrame:
    """ROC and precision-recall points of every classifier on the same validation rows."""
    scores, _, _ = classifier_scores(ReorderSuite(StudyData(spark, data_dir)), names)
    return mt.curve_points_by(mt.model_scores(scores))


def leaderboard_by_segment(spark: SparkSession, data_dir: str, names=md.CLASSIFIERS) -> DataFrame:
    """Average precision of every classifier within each department of the candidate product.

    Every model is trained once on all departments.  Products without a department
    form one group with a NULL id.
    """
    suite = ReorderSuite(StudyData(spark, data_dir))
    scores, _, _ = classifier_scores(suite, names)
    return segment_precision(scores.join(suite.val.select(*PAIR, "department_id", "department"), PAIR))


def segment_precision(scores: DataFrame) -> DataFrame:
    """Rows, positives and average precision per model and department of scored rows."""
    rows = scores.withColumn("_segment", F.concat_ws(":", "model", "department_id"))
    sizes = rows.groupBy("_segment", "model", "department_id").agg(
        F.max("department").alias("department"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    areas = mt.areas_by(mt.model_scores(rows, group="_segment"), "_segment")
    return sizes.join(areas, "_segment", "left").select(
        "model", "department_id", "department", "rows", "positives", F.col("average_precision").alias("pr_auc")
    )


def regressor_leaderboard(spark: SparkSession, data_dir: str, names=md.REGRESSORS) -> DataFrame:
    suite = NextOrderSuite(StudyData(spark, data_dir))
    suite.prepare()
    union, ok, _ = side_by_side(list(names), suite.predictions)
    m = mt.regression_metrics_by(union, "actual", "predicted")
    sizes = spark.createDataFrame([(n, suite.train_size(n)) for n in ok], "model string, TrainSize string")
    return (
        m.join(F.broadcast(sizes), "model")
        .select(F.col("model").alias("Model"), F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R2"), "TrainSize")
        .orderBy("MAE", "Model")
    )


def baseline_reorder_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on the sparse recipe: threshold and ranking metrics."""
    suite = ReorderSuite(StudyData(spark, data_dir))
    sc = suite.scores("logistic_regression").withColumn("model", F.lit("logistic_regression"))
    thr = mt.threshold_metrics_by(sc)
    areas = mt.areas_by(mt.model_scores(sc))
    rate = sc.groupBy("model").agg(F.avg("label").alias("positive_rate"))
    return thr.join(areas, "model").join(rate, "model").select(
        "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision", "positive_rate"
    )


def baseline_next_order_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on centred, scaled numerics and one-hot weekday and hour."""
    suite = NextOrderSuite(StudyData(spark, data_dir))
    pred = suite.predictions("linear_regression")
    m = mt.regression_metrics(pred, "actual", "predicted")
    return m.select(
        F.lit(suite.sizes.get("train", 0)).cast("bigint").alias("train_rows"),
        F.col("n_rows").alias("validation_rows"),
        "mae",
        "rmse",
        "r2",
    )


def class_balanced_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    suite = ReorderSuite(StudyData(spark, data_dir))
    split = suite.s.reorder_split
    per = split.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_if(F.col(LABEL) == 1).cast("bigint").alias("n_positive")
    )
    heavy = suite.heavy_train.agg(
        F.lit("heavy_train").alias("split"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("n_positive"),
    )
    both = per.unionByName(heavy)
    return both.withColumn("positive_rate", F.col("n_positive") / F.col("n_rows"))


# -- recipe jobs ---------------------------------------------------------------


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    s.inputs = s.inputs.without_rows()
    rows = [("reorder", c, r) for c, r in pp.column_roles(s.reorder, LABEL)]
    rows += [("next_order", c, r) for c, r in pp.column_roles(s.next_order, TARGET, NEXT_CATEGORICAL)]
    return spark.createDataFrame(rows, "dataset string, column_name string, role string")


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return s.reorder.select(
        *PAIR,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("order_dow", "order_hour_of_day", "prod_reorder_rate")],
    )


def _holdout_train(s: StudyData) -> DataFrame:
    return s.next_holdout.filter(F.col("split") == "train")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    med = pp.numeric_medians(_holdout_train(StudyData(spark, data_dir)), NEXT_NUMERIC)
    return spark.createDataFrame(list(med.items()), "column_name string, median double")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    modes = pp.category_modes(StudyData(spark, data_dir).reorder, REORDER_CATEGORICAL)
    return spark.createDataFrame(
        [(c, m, n) for c, (m, n) in modes.items()], "column_name string, mode string, n_rows bigint"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    r = pp.Recipe.fit(_holdout_train(StudyData(spark, data_dir)), NEXT_NUMERIC, [], "dense")
    return spark.createDataFrame(
        [(c, r.means[c], r.scales[c]) for c in NEXT_NUMERIC], "column_name string, mean double, scale double"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    r = pp.Recipe.fit(_holdout_train(StudyData(spark, data_dir)), [], NEXT_CATEGORICAL, "sparse_b")
    return spark.createDataFrame(
        [(c, int(v), i) for c in NEXT_CATEGORICAL for i, v in enumerate(r.vocab[c])],
        "column_name string, category int, position int",
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    r = pp.Recipe.fit(s.reorder, [], REORDER_CATEGORICAL, "dense")
    return s.reorder.select(
        *PAIR, r.ordinal_code("aisle").cast("int").alias("aisle_code"), r.ordinal_code("department").cast("int").alias("department_code")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    r = pp.Recipe.fit(_holdout_train(s), NEXT_NUMERIC, NEXT_CATEGORICAL, "dense")
    rows = r.transform_array(s.next_holdout, ["user_id", F.col(TARGET).alias("label")])
    return rows.select("user_id", "features", "label")


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    r = pp.Recipe.fit(_holdout_train(StudyData(spark, data_dir)), [], NEXT_CATEGORICAL, "sparse_b")
    r.num_cols = NEXT_NUMERIC  # their names need no medians or scales
    return spark.createDataFrame(list(enumerate(r.feature_names())), "position int, name string")
