"""The history replay, segment areas, curve points and the kernel regression, on small rows."""

import numpy as np
import pytest

from basketry.operators import kernels as kn
from basketry.operators import metrics as mt
from basketry.plans.modeling import segment_precision


SCORES = [("m", 0.9, 1, 1), ("m", 0.8, 0, 1), ("m", 0.8, 1, None), ("m", 0.1, 0, None), ("n", -2.0, 1, 1), ("n", -3.0, 0, 1)]


def test_curve_points_add_up_to_the_areas(spark):
    scores = spark.createDataFrame([r[:3] for r in SCORES], "model string, score double, label int")
    areas = {r.model: r for r in mt.areas_by(scores).collect()}
    points = mt.curve_points_by(scores).toPandas()
    for (model, curve), p in points.groupby(["model", "curve"]):
        p = p.assign(t=p["threshold"].fillna(np.inf)).sort_values("t", ascending=False)
        x, y = p["x"].to_numpy(), p["y"].to_numpy()
        assert (np.diff(x) >= 0).all() and x[0] == 0 and x[-1] == 1
        if curve == "roc":
            assert np.trapezoid(y, x) == pytest.approx(areas[model].roc_auc)
        else:
            assert (np.diff(x) * y[1:]).sum() == pytest.approx(areas[model].average_precision)
        assert len(p) == areas[model].roc_points


def test_segments_without_a_department_form_one_group(spark):
    rows = [(*r, "d" if r[3] else None) for r in SCORES]
    frame = spark.createDataFrame(rows, "model string, score double, label int, department_id int, department string")
    got = {(r.model, r.department_id): (r.rows, r.positives, r.pr_auc) for r in segment_precision(frame).collect()}
    assert got == {("m", 1): (2, 1, 1.0), ("m", None): (2, 1, 1.0), ("n", 1): (2, 1, 1.0)}


def test_kernel_regression_minimises_the_tube_loss(spark):
    rng = np.random.default_rng(0)
    y = rng.exponential(7.0, 400)  # skewed, most errors leave the tube
    rows = spark.createDataFrame([([0.0, 0.0], float(v)) for v in y], "features array<double>, label double")
    fmap, coef, intercept = kn.rbf_svr(rows, 2, C=5.0, epsilon=1.0, n_components=8)
    fit = kn.linear_predict(fmap, rows.limit(1), [], coef, intercept).first()[0]
    loss = lambda b: np.maximum(np.abs(y - b) - 1.0, 0.0).sum()
    assert loss(fit) <= 1.001 * min(loss(b) for b in np.linspace(0, 30, 3001))
