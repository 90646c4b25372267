"""Evaluation of scored rows: threshold metrics, ROC and precision-recall, errors.

Curves group rows by distinct score first (a map-side combined aggregate),
then take running totals from the highest score down with the bucketed
running sum of ``ranking``.  Areas are sums over score groups, using each
group's own counts and the running totals, so no lag window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import safe_ratio
from basketry.operators import ranking as rk


def scored_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rows with a non-null label and score, as ``label`` int and ``score`` double."""
    return df.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label).cast("int").alias("label"), F.col(score).cast("double").alias("score")
    )


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; 0 on any zero denominator."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    rows = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    c = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == p).alias("_ok"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if(p == 1).alias("_pp"),
        F.count_if(y == 1).alias("_ap"),
    )
    precision = safe_ratio("_tp", "_pp")
    recall = safe_ratio("_tp", "_ap")
    return c.select(
        F.col("n_rows").cast("bigint"),
        safe_ratio("_ok", "n_rows").alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def score_groups(scored: DataFrame) -> DataFrame:
    """One row per distinct score, high to low, with counts and running totals.

    Columns: score, tp, fp (this group), tp_cum, fp_cum (score >= this one).
    """
    groups = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("tp"),
        F.count_if(F.col("label") == 0).cast("double").alias("fp"),
    )
    d = rk.with_range_bucket(groups.withColumn("_neg", -F.col("score")), "_neg")
    return rk.running_totals(d, ["_neg"], ["tp", "fp"]).drop("_neg", rk.BUCKET)


def _class_totals(scored: DataFrame) -> tuple[int, int]:
    r = scored.agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")
    ).first()
    return int(r["p"]), int(r["n"])


def curve_areas(groups: DataFrame, n_pos: int, n_neg: int) -> DataFrame:
    """ROC area (trapezoids; ties count half) and average precision, one row."""
    P, N = float(n_pos), float(n_neg)
    roc_term = (F.col("fp") / F.lit(N)) * (F.lit(2.0) * F.col("tp_cum") - F.col("tp")) / F.lit(2.0 * P)
    ap_term = (F.col("tp") / F.lit(P)) * F.col("tp_cum") / (F.col("tp_cum") + F.col("fp_cum"))
    agg = groups.agg(
        F.sum(roc_term).alias("roc_auc"), F.sum(ap_term).alias("average_precision"), F.count(F.lit(1)).alias("k")
    )
    return agg.select(
        F.lit(n_pos).cast("bigint").alias("n_pos"),
        F.lit(n_neg).cast("bigint").alias("n_neg"),
        (F.col("roc_auc") if n_pos and n_neg else F.lit(None).cast("double")).alias("roc_auc"),
        (F.col("average_precision") if n_pos else F.lit(None).cast("double")).alias("average_precision"),
        F.col("k").cast("bigint").alias("n_scores"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    p, n = _class_totals(scored)
    return curve_areas(score_groups(scored), p, n).select("n_pos", "n_neg", "roc_auc")


def average_precision(scored: DataFrame) -> DataFrame:
    p, n = _class_totals(scored)
    return curve_areas(score_groups(scored), p, n).select("n_pos", "average_precision")


def roc_curve(scored: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, after a first (+inf, 0, 0) point."""
    p, n = _class_totals(scored)
    pts = score_groups(scored).select(
        F.col("score").alias("threshold"),
        safe_ratio("fp_cum", F.lit(n), zero=None).alias("fpr"),
        safe_ratio("tp_cum", F.lit(p), zero=None).alias("tpr"),
    )
    start = scored.sparkSession.createDataFrame(
        [(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double"
    )
    return start.unionByName(pts)


def pr_curve(scored: DataFrame) -> DataFrame:
    """(threshold, precision, recall) per distinct score, plus (NULL, 1, 0)."""
    p, _ = _class_totals(scored)
    pts = score_groups(scored).select(
        F.col("score").alias("threshold"),
        (F.col("tp_cum") / (F.col("tp_cum") + F.col("fp_cum"))).alias("precision"),
        safe_ratio("tp_cum", F.lit(p), zero=None).alias("recall"),
    )
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(end)


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """MAE, RMSE and R^2 = 1 - MSE / population variance (NULL when it is 0)."""
    rows = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    e = F.col(actual).cast("double") - F.col(predicted).cast("double")
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(F.col(actual).cast("double")).alias("_var"),
    )
    return agg.select(
        F.col("n_rows").cast("bigint"),
        "mae",
        F.sqrt("_mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_var") > 0, F.col("_var")))).alias("r2"),
    )


def model_scores(scored: DataFrame, label: str = "label", score: str = "score", group: str = "model") -> DataFrame:
    return scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        group, F.col(label).cast("int").alias("label"), F.col(score).cast("double").alias("score")
    )


def score_groups_by(scored: DataFrame, group: str = "model") -> DataFrame:
    """``score_groups`` for each group, with the group's class sizes ``n_pos`` and ``n_neg``.

    ``scored`` has ``group``, ``label`` and ``score``.  Class sizes are one row per
    group (a model, or a model's segment), so they are joined by broadcast.
    """
    groups = scored.groupBy(group, "score").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("tp"),
        F.count_if(F.col("label") == 0).cast("double").alias("fp"),
    )
    d = rk.with_range_bucket(groups.withColumn("_neg", -F.col("score")), "_neg")
    run = rk.running_totals(d, ["_neg"], ["tp", "fp"], group=group).drop("_neg", rk.BUCKET)
    sizes = scored.groupBy(group).agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    )
    return run.join(F.broadcast(sizes), group)


def areas_by(scored: DataFrame, group: str = "model") -> DataFrame:
    """Per group: n_pos, n_neg, ROC area, average precision and curve point counts."""
    roc_term = F.try_divide(
        F.col("fp") * (F.lit(2.0) * F.col("tp_cum") - F.col("tp")), F.lit(2.0) * F.col("n_pos") * F.col("n_neg")
    )
    ap_term = F.try_divide(F.col("tp") * F.col("tp_cum"), F.col("n_pos") * (F.col("tp_cum") + F.col("fp_cum")))
    return score_groups_by(scored, group).groupBy(group, "n_pos", "n_neg").agg(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.sum(roc_term)).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.sum(ap_term)).alias("average_precision"),
        (F.count(F.lit(1)) + 1).cast("bigint").alias("roc_points"),
        (F.count(F.lit(1)) + 1).cast("bigint").alias("pr_points"),
    )


def curve_points_by(scored: DataFrame, group: str = "model") -> DataFrame:
    """Per group: every point of its ROC curve ('roc') and precision-recall curve ('pr').

    ``x`` and ``y`` are the false and true positive rates, or recall and precision.
    Each curve starts with the point at which no row is predicted positive.
    """
    tp, fp = F.col("tp_cum"), F.col("fp_cum")
    recall = F.try_divide(tp, F.col("n_pos"))

    def point(curve, threshold, x, y):
        fields = {"curve": F.lit(curve), "threshold": threshold.cast("double"), "x": x, "y": y}
        return F.struct(*[c.alias(n) for n, c in fields.items()])

    points = score_groups_by(scored, group).select(
        group,
        F.inline(
            F.array(
                point("roc", F.col("score"), F.try_divide(fp, F.col("n_neg")), recall),
                point("pr", F.col("score"), recall, tp / (tp + fp)),
            )
        ),
    )
    starts = scored.select(group).distinct().select(
        group,
        F.inline(
            F.array(
                point("roc", F.lit(float("inf")), F.lit(0.0), F.lit(0.0)),
                point("pr", F.lit(None), F.lit(0.0), F.lit(1.0)),
            )
        ),
    )
    return starts.unionByName(points)


def threshold_metrics_by(scored: DataFrame, group: str = "model") -> DataFrame:
    """Per group: accuracy and class-1 precision, recall, F1 of ``prediction``."""
    y, p = F.col("label").cast("int"), F.col("prediction").cast("int")
    c = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == p).alias("_ok"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if(p == 1).alias("_pp"),
        F.count_if(y == 1).alias("_ap"),
    )
    precision = safe_ratio("_tp", "_pp")
    recall = safe_ratio("_tp", "_ap")
    return c.select(
        group,
        safe_ratio("_ok", "n_rows").alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def regression_metrics_by(df: DataFrame, actual: str, predicted: str, group: str = "model") -> DataFrame:
    rows = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    e = F.col(actual).cast("double") - F.col(predicted).cast("double")
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(F.col(actual).cast("double")).alias("_var"),
    )
    return agg.select(
        group,
        F.col("n_rows").cast("bigint"),
        "mae",
        F.sqrt("_mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_var") > 0, F.col("_var")))).alias("r2"),
    )
