"""Small hand-checked cases for metrics, samples, splits, recipes and linear models."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from basketry.operators import metrics as mt
from basketry.operators import models as md
from basketry.operators import preprocess as pp
from basketry.operators import sampling as sp


def scored(spark, scores, labels):
    return spark.createDataFrame(list(zip(labels, scores)), "label int, score double")


def test_roc_and_average_precision(spark):
    df = scored(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    assert mt.roc_auc(df).first()["roc_auc"] == pytest.approx(0.75)
    assert mt.average_precision(df).first()["average_precision"] == pytest.approx(5 / 6)
    curve = mt.roc_curve(df).orderBy(F.desc("threshold")).collect()
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0) and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)


def test_all_scores_equal(spark):
    df = scored(spark, [0.3] * 5, [1, 0, 0, 1, 0])
    assert mt.roc_auc(df).first()["roc_auc"] == pytest.approx(0.5)
    assert mt.average_precision(df).first()["average_precision"] == pytest.approx(0.4)


def test_no_predicted_positives_gives_zero(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "label int, prediction int")
    r = mt.classification_metrics(df, "label", "prediction").first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
    assert r["accuracy"] == pytest.approx(1 / 3)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 3.0)], "a double, p double")
    r = mt.regression_metrics(df, "a", "p").first()
    assert r["mae"] == pytest.approx(1.0) and r["rmse"] == pytest.approx(math.sqrt(5 / 3))
    assert r["r2"] == pytest.approx(1 - (5 / 3) / (8 / 3))


def labelled(spark, pos=3, neg=100):
    rows = [(i, 1) for i in range(pos)] + [(1000 + i, 0) for i in range(neg)]
    return spark.createDataFrame(rows, "user_id long, y int").withColumn("product_id", F.lit(7).cast("long"))


def test_downsample_and_balanced_sample_counts(spark):
    df = labelled(spark)
    down = sp.downsample_negatives(df, "y", ["user_id", "product_id"], 5, 42)
    assert down.count() == 18 and down.filter("y = 1").count() == 3
    assert sp.balanced_sample(df, "y", ["user_id", "product_id"], 10, 42).count() == 8


def test_splits_are_exact_and_ignore_partitioning(spark):
    df = labelled(spark, 30, 71)
    keys = ["user_id", "product_id"]
    a = sp.stratified_split(df, "y", keys, 0.2, 42)
    b = sp.stratified_split(df.repartition(7), "y", keys, 0.2, 42)
    va = {r["user_id"] for r in a.filter("split = 'validation'").collect()}
    vb = {r["user_id"] for r in b.filter("split = 'validation'").collect()}
    assert va == vb and len(va) == math.ceil(0.2 * 101)
    pos_val = a.filter("split = 'validation' AND y = 1").count()
    assert pos_val in (6, 7)
    r = sp.random_split(df, keys, 0.2, 42)
    assert r.filter("split = 'validation'").count() == math.ceil(0.2 * 101)


def test_time_series_folds_blocks(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 11)], "user_id long, order_id long")
    rows = sp.time_series_folds(df, "order_id", ["user_id"], 3).collect()
    test = {f: sorted(r["user_id"] for r in rows if r["fold"] == f and r["role"] == "test") for f in (1, 2, 3)}
    assert test == {1: [5, 6], 2: [7, 8], 3: [9, 10]}
    train3 = sorted(r["user_id"] for r in rows if r["fold"] == 3 and r["role"] == "train")
    assert train3 == list(range(1, 9))


def test_kfold_blocks(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "user_id long")
    folds = {r["user_id"]: r["fold"] for r in sp.kfold_assign(df, "user_id", 3).collect()}
    assert [folds[i] for i in range(10)] == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_recipe_statistics(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, c string")
    r = pp.Recipe.fit(df, ["x"], ["c"], "dense")
    assert r.fill["x"] == pytest.approx(2.5)
    assert r.modes["c"] == "a"
    probe = spark.createDataFrame([(1.0, "z")], "x double, c string")
    assert probe.select(r.ordinal_code("c").alias("o")).first()["o"] == -1.0
    oh = pp.Recipe.fit(df, [], ["c"], "sparse_b")
    assert probe.select(*oh.onehot_exprs("c")).first() == (0.0, 0.0)
    pop = pp.Recipe.fit(df.filter("x IS NOT NULL"), ["x"], [], "sparse_b")
    assert pop.scales["x"] == pytest.approx(3.535534, abs=1e-6)


def test_ridge_and_lasso_slopes(spark):
    rows = [(Vectors.dense([x]), y) for x, y in [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (10.0, 9.0)]]
    df = spark.createDataFrame(rows, ["features", "label"])
    y_std = df.agg(F.stddev_pop("label")).first()[0]
    ridge = md.regressor("ridge_regression", 4, y_std, alpha=1.0).fit(df)
    assert ridge.coefficients[0] == pytest.approx(0.843137, abs=1e-5)
    lasso = md.regressor("lasso_regression", 4, alpha=0.5).fit(df)
    assert lasso.coefficients[0] == pytest.approx(0.82, abs=1e-4)


@pytest.mark.parametrize(
    "values", [[3.0], [1.0, 2.0], [5.0, 1.0, 9.0], [7.0] * 40 + [1.0, 8.0], [None, 2.0, None, 4.0], [None], list(map(float, range(30_001))), [0.5 * i for i in range(30_000)]]
)
def test_medians_are_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = sorted(v for v in values if v is not None)
    want = (known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2 if known else None
    assert pp.numeric_medians(df, ["v"]) == {"v": want}


def test_areas_of_an_empty_table_are_null(spark):
    empty = spark.createDataFrame([], "label int, score double")
    assert mt.roc_auc(empty).first().roc_auc is None
    assert mt.average_precision(empty).first().average_precision is None


def test_naive_bayes_priors_are_class_shares(spark):
    rows = spark.createDataFrame([(Vectors.dense([0.0]), float(y)) for y in (0, 0, 0, 1)], ["features", "label"])
    model = md.classifier("bernoulli_nb", 4.0, 4, weighted=False).fit(rows)
    got = model.transform(rows).select(md.naive_bayes_score(model.stages[-1], {0.0: 3, 1.0: 1}).alias("p")).first().p
    # Smoothed chances of the feature's 0: 4/5 in class 0, 2/3 in class 1.
    assert got == pytest.approx(0.25 * 2 / 3 / (0.25 * 2 / 3 + 0.75 * 4 / 5))
