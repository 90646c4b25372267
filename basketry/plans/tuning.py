"""Tuned boosted trees: the search, the kept models, their curves, errors and attributions.

A search draws settings at random, scores each on three folds and refits the best on all
training rows.  Its results and the fitted trees are kept in the shared folder under a
fingerprint of the training rows, so that explanation and robustness jobs use the same model
without fitting again, and other data never meets an old model.
"""

from __future__ import annotations

import functools
import hashlib
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import boosting as bo
from basketry.operators import explain as ex
from basketry.operators import metrics as mt
from basketry.operators import preprocess as pp
from basketry.operators import sampling as sp
from basketry.operators import selection as se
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
)
from basketry.session import model_rows, run_dir

CLASSIFIER_SETTINGS, REGRESSOR_SETTINGS, FOLDS = 20, 25, 3
#: Most training rows of the reorder search, and rows explained.
TUNE_TRAIN_CAP, EXPLAIN_ROWS = 250_000, 3000


def stratified_folds(df: DataFrame, label: str, keys: list[str], k: int = FOLDS) -> DataFrame:
    """Unshuffled folds that keep the classes' shares: blocks of each class in key order."""
    parts = []
    for (c,) in df.select(label).distinct().collect():
        rows = sp.ordered_positions(df.filter(F.col(label) == c), keys[0], keys[1:])
        ends = sp.fold_bounds(rows.count(), k)
        fold = sum(((F.col("_pos") >= e).cast("int") for e in ends[:-1]), F.lit(0))
        parts.append(rows.withColumn("fold", fold).drop("_pos"))
    return functools.reduce(DataFrame.unionByName, parts)


class Tuned:
    """Search, refit and predictions; subclasses say on which rows and for which score."""

    keys: list[str]
    label: str
    numeric: list[str]
    categorical: list[str]
    higher_is_better: bool
    loss = staticmethod(bo.squared)
    score = staticmethod(bo.mean_absolute_error)

    def __init__(self, s: StudyData, train: DataFrame, held: DataFrame, n_settings: int, space: dict = se.SPACE):
        self.spark, self.train, self.held = s.spark, train, held
        self.settings = se.draw_settings(space, n_settings)

    def folds(self) -> DataFrame:
        raise NotImplementedError

    @cached_property
    def recipe(self) -> pp.Recipe:
        return pp.Recipe.fit(self.train, self.numeric, self.categorical, "dense")

    def rows(self, df: DataFrame) -> DataFrame:
        """Keys, label and the array of features."""
        return self.recipe.transform_array(df, [*self.keys, F.col(self.label).cast("double").alias("label")])

    @cached_property
    def train_rows(self) -> int:
        return self.train.count()

    @cached_property
    def home(self) -> str:
        columns = sorted(self.train.columns)
        content = self.train.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
        name = repr((type(self).__name__, columns, tuple(content), self.settings))
        return run_dir(self.spark, "tuned", hashlib.sha256(name.encode()).hexdigest()[:32])

    def _kept(self, name: str, build) -> DataFrame:
        path = f"{self.home}/{name}"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:  # not there yet, or a stopped run left no rows
            build().write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

    @cached_property
    def _packed(self) -> tuple[DataFrame, list]:
        rows = model_rows(self.rows(self.train).join(self.folds(), self.keys))
        edges = bo.bin_edges(rows, self.recipe.width)
        return bo.pack(rows, edges), edges

    def _search(self) -> DataFrame:
        blocks, edges = self._packed
        scores = bo.fold_scores(blocks, len(edges), self.settings, list(range(FOLDS)), self.loss, self.score)
        return se.results_frame(self.spark, se.ranked(self.settings, scores, self.higher_is_better))

    @cached_property
    def results(self) -> DataFrame:
        """One row per drawn setting with its mean score and rank."""
        return self._kept("search", self._search)

    @cached_property
    def chosen(self) -> dict:
        return self.results.filter("chosen").select(*se.PARAMS).first().asDict()

    def keep_model(self) -> DataFrame:
        """The trees' nodes of the chosen setting, fitted on all training rows."""
        return self._kept("trees", lambda: bo.fit_trees(*self._packed, self.chosen, self.loss))

    @cached_property
    def trees(self) -> list[ex.Tree]:
        return bo.read_trees(self.keep_model())

    def margins(self, df: DataFrame) -> DataFrame:
        """Keys, label and the model's raw output."""
        return bo.predict(self.rows(df), self.trees, [*self.keys, "label"])

    def attributions(self) -> DataFrame:
        """Tree Shapley values of up to 3,000 held-out rows, numbered by ``row_id``."""
        some = sp.sample_rows(self.held, EXPLAIN_ROWS, 42, self.keys, "explain")
        rows = self.recipe.transform_array(some, [F.col(self.keys[0]).alias("row_id")])
        return ex.tree_shap(rows.repartition(16), self.trees, [1.0] * len(self.trees), self.recipe.feature_names())

    def setting_columns(self) -> list:
        """The chosen setting as columns."""
        return [F.lit(self.chosen[p]).cast(self.results.schema[p].dataType).alias(p) for p in se.PARAMS]


class TunedClassifier(Tuned):
    """Reorders of the next order, chosen by average precision on the log loss."""

    keys, label, numeric, categorical = PAIR, LABEL, REORDER_NUMERIC, REORDER_CATEGORICAL
    higher_is_better = True
    loss, score = staticmethod(bo.logistic), staticmethod(bo.average_precision)

    def __init__(self, s: StudyData, n_settings: int = CLASSIFIER_SETTINGS, cap: int = TUNE_TRAIN_CAP, **kw):
        split = s.reorder_split
        train = split.filter("split = 'train'").drop("split")
        train = model_rows(sp.sample_rows(train, cap, 42, PAIR, "tune"))
        super().__init__(s, train, split.filter("split = 'validation'").drop("split"), n_settings, **kw)

    def folds(self) -> DataFrame:
        return stratified_folds(self.train.select(*PAIR, LABEL), LABEL, PAIR).select(*PAIR, "fold")

    def scores(self, df: DataFrame) -> DataFrame:
        """Keys, label and the class-1 probability as ``score``."""
        return self.margins(df).select(*PAIR, "label", (1 / (1 + F.exp(-F.col("margin")))).alias("score"))


class TunedRegressor(Tuned):
    """Days to the next order, chosen by mean absolute error."""

    keys, label, numeric, categorical = ["user_id"], TARGET, NEXT_NUMERIC, NEXT_CATEGORICAL
    higher_is_better = False

    def __init__(self, s: StudyData, n_settings: int = REGRESSOR_SETTINGS, **kw):
        split = s.next_holdout
        train, held = (split.filter(F.col("split") == part).drop("split") for part in ("train", "holdout"))
        super().__init__(s, train, held, n_settings, **kw)

    def folds(self) -> DataFrame:
        return sp.kfold_assign(self.train.select("user_id"), "user_id", FOLDS)


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drawn setting of the days-to-next-order search with its mean fold error and rank.

    The chosen setting is refitted on all training rows and kept.
    """
    t = TunedRegressor(StudyData(spark, data_dir))
    t.keep_model()
    return t.results


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen setting for reorders and its areas on the validation rows."""
    t = TunedClassifier(StudyData(spark, data_dir))
    areas = mt.areas_by(mt.model_scores(t.scores(t.held).withColumn("model", F.lit("tuned"))))
    return areas.select(
        *t.setting_columns(),
        F.col("average_precision").alias("val_pr_auc"),
        F.col("roc_auc").alias("val_roc_auc"),
        F.lit(t.train_rows).cast("bigint").alias("train_rows"),
    )


def tuned_classifier_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall curves of the tuned classifier with their areas."""
    t = TunedClassifier(StudyData(spark, data_dir))
    scores = model_rows(mt.model_scores(t.scores(t.held).withColumn("model", F.lit("tuned"))))
    area = F.when(F.col("curve") == "roc", F.col("roc_auc")).otherwise(F.col("average_precision"))
    points = mt.curve_points_by(scores).join(F.broadcast(mt.areas_by(scores)), "model")
    return points.select("curve", "threshold", "x", "y", area.alias("area"))


def tune_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen setting for days to next order and its errors on the holdout users."""
    t = TunedRegressor(StudyData(spark, data_dir))
    errors = mt.regression_metrics(t.margins(t.held), "label", "margin")
    return errors.select(
        *t.setting_columns(),
        F.col("mae").alias("holdout_mae"),
        F.col("rmse").alias("holdout_rmse"),
        F.col("r2").alias("holdout_r2"),
        F.lit(t.train_rows).cast("bigint").alias("train_rows"),
    )


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-dependent tree Shapley values of the tuned regressor on up to 3,000 holdout users."""
    return TunedRegressor(StudyData(spark, data_dir)).attributions()


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the tuned regressor by mean absolute attribution."""
    return ex.shap_summary(tree_shap(spark, data_dir))


def noise_robustness(spark: SparkSession, data_dir: str, sigma: float = 0.05) -> DataFrame:
    """Average precision of the tuned classifier on clean and noisy validation rows."""
    t = TunedClassifier(StudyData(spark, data_dir))
    # Ids are features too, so they get noise; the untouched key copies are not needed here.
    noisy = with_noise(t.held, PAIR, sigma, 42, skip=(LABEL,)).drop("row_user_id", "row_product_id")
    scored = [t.scores(rows).withColumn("model", F.lit(m)) for m, rows in (("clean", t.held), ("noisy", noisy))]
    areas = mt.areas_by(mt.model_scores(scored[0].unionByName(scored[1])))
    area = lambda m: F.max(F.when(F.col("model") == m, F.col("average_precision")))
    return areas.agg(area("clean").alias("clean_pr_auc"), area("noisy").alias("noisy_pr_auc")).select(
        F.lit(t.held.count()).cast("bigint").alias("rows"),
        "clean_pr_auc",
        "noisy_pr_auc",
        (F.col("noisy_pr_auc") - F.col("clean_pr_auc")).alias("delta"),
    )


def tuned_regressor_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual days to next order of every holdout user."""
    t = TunedRegressor(StudyData(spark, data_dir))
    return t.margins(t.held).select(
        "user_id",
        F.col("label").alias("actual"),
        F.col("margin").alias("predicted"),
        (F.col("label") - F.col("margin")).alias("residual"),
    )
