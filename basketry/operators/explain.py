"""Feature attributions: path-dependent TreeSHAP, linear SHAP and kernel SHAP.

TreeSHAP follows Lundberg, Erion and Lee (2018), "Consistent individualized
feature attribution for tree ensembles", Algorithm 2, vectorised over the rows
of an Arrow batch.  Trees come from the model's saved node table (a public
format), are small (bounded by rounds x leaves) and travel to the executors
inside the function closure; the explained rows stay distributed and are
processed batch by batch in ``mapInPandas``.

Kernel SHAP follows Lundberg and Lee (2017): for each explained row, sampled
coalitions replace the absent features with background rows, the model
scores all of them in Spark, and a weighted least-squares fit per row (in
``applyInPandas``) gives the attributions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def trees_from_saved(spark: SparkSession, model_dir: str, classification_tree: bool = False) -> list[Tree]:
    """Read the node tables of a saved MLlib tree model (single tree or ensemble)."""
    nodes = spark.read.parquet(f"{model_dir}/data")
    if "treeID" not in nodes.columns:
        nodes = nodes.select(F.lit(0).alias("treeID"), F.struct(*nodes.columns).alias("nodeData"))
    pdf = nodes.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
    ).toPandas()
    out = []
    for _, g in pdf.sort_values(["treeID", "id"]).groupby("treeID"):
        n = int(g["id"].max()) + 1
        left = np.full(n, -1)
        right = np.full(n, -1)
        feat = np.full(n, -1)
        thr = np.zeros(n)
        val = np.zeros(n)
        cover = np.zeros(n)
        for r in g.itertuples(index=False):
            i = int(r.id)
            left[i], right[i], feat[i] = int(r.left), int(r.right), int(r.feature)
            thr[i] = float(r.thr[0]) if r.thr is not None and len(r.thr) else 0.0
            stats = list(r.stats)
            cover[i] = float(sum(stats)) if classification_tree else float(stats[0])
            val[i] = float(r.prediction)
        out.append(Tree(left, right, feat, thr, val, cover))
    return out


def tree_expected_value(t: Tree) -> float:
    leaves = t.left < 0
    return float((t.value[leaves] * t.cover[leaves]).sum() / t.cover[leaves].sum())


def tree_predict(t: Tree, X: np.ndarray) -> np.ndarray:
    node = np.zeros(len(X), dtype=int)
    for _ in range(64):
        inner = t.left[node] >= 0
        if not inner.any():
            break
        f = t.feature[node]
        go_left = X[np.arange(len(X)), np.maximum(f, 0)] <= t.threshold[node]
        node = np.where(inner, np.where(go_left, t.left[node], t.right[node]), node)
    return t.value[node]


def tree_shap_values(t: Tree, X: np.ndarray) -> np.ndarray:
    """Path-dependent Shapley values of one tree for every row of ``X`` (n x d)."""
    n, d = X.shape
    phi = np.zeros((n, d))

    def extend(path, pz, po, pi):
        feats, zs, os_, ws = path
        l = len(feats)
        feats, zs, os_ = feats + [pi], zs + [pz], os_ + [po]
        ws = [w.copy() for w in ws] + [np.ones(n) if l == 0 else np.zeros(n)]
        for i in range(l - 1, -1, -1):
            ws[i + 1] = ws[i + 1] + po * ws[i] * (i + 1) / (l + 1)
            ws[i] = pz * ws[i] * (l - i) / (l + 1)
        return feats, zs, os_, ws

    def unwound_weights(path, i):
        feats, zs, os_, ws = path
        l = len(feats) - 1
        o, z = os_[i], zs[i]
        nxt = ws[l].copy()
        out = [None] * l
        has_o = o != 0
        o_safe = np.where(has_o, o, 1.0)
        for j in range(l - 1, -1, -1):
            a = nxt * (l + 1) / ((j + 1) * o_safe)
            b = ws[j] * (l + 1) / (z * (l - j)) if z != 0 else np.zeros(n)
            w_j = np.where(has_o, a, b)
            nxt = np.where(has_o, ws[j] - a * z * (l - j) / (l + 1), nxt)
            out[j] = w_j
        return out

    def unwind(path, i):
        feats, zs, os_, ws = path
        new_w = unwound_weights(path, i)
        return (feats[:i] + feats[i + 1 :], zs[:i] + zs[i + 1 :], os_[:i] + os_[i + 1 :], new_w)

    def recurse(j, path, pz, po, pi):
        path = extend(path, pz, po, pi)
        feats, zs, os_, ws = path
        if t.left[j] < 0:
            for i in range(1, len(feats)):
                w = np.sum(unwound_weights(path, i), axis=0)
                phi[:, feats[i]] += w * (os_[i] - zs[i]) * t.value[j]
            return
        f = int(t.feature[j])
        goes_left = (X[:, f] <= t.threshold[j]).astype(float)
        iz, io = 1.0, np.ones(n)
        if f in feats[1:]:
            k = feats.index(f, 1)
            iz, io = zs[k], os_[k]
            path = unwind(path, k)
        for child, hot in ((t.left[j], goes_left), (t.right[j], 1.0 - goes_left)):
            recurse(int(child), path, iz * t.cover[child] / t.cover[j], io * hot, f)

    recurse(0, ([], [], [], []), 1.0, np.ones(n), -1)
    return phi


def ensemble_shap(trees: list[Tree], weights: list[float], X: np.ndarray) -> tuple[np.ndarray, float]:
    """Attributions and base value of the weighted sum of trees."""
    phi = np.zeros_like(X, dtype=float)
    base = 0.0
    for t, w in zip(trees, weights):
        phi += w * tree_shap_values(t, X)
        base += w * tree_expected_value(t)
    return phi, base


def tree_shap(
    rows: DataFrame,
    trees: list[Tree],
    weights: list[float],
    feature_names: list[str],
    row_id: str = "row_id",
    features: str = "features",
) -> DataFrame:
    """(row_id, feature, shap, base_value) for every row of ``rows`` and feature."""
    names = list(feature_names)
    base_value = float(sum(w * tree_expected_value(t) for t, w in zip(trees, weights)))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf[features].to_numpy()).astype(float)
            phi, _ = ensemble_shap(trees, weights, X)
            yield pd.DataFrame(
                {
                    "row_id": np.repeat(pdf[row_id].to_numpy(), len(names)),
                    "feature": np.tile(names, len(pdf)),
                    "shap": phi.reshape(-1),
                    "base_value": base_value,
                }
            )

    return rows.select(row_id, features).mapInPandas(
        run, "row_id bigint, feature string, shap double, base_value double"
    )


def linear_shap(rows: DataFrame, coef: list[float], feature_names: list[str], row_id: str = "row_id") -> DataFrame:
    """coefficient x (value - mean over the explained rows), per row and feature."""
    x = F.col("features")
    means = rows.select(
        *[F.avg(x[j]).alias(f"m{j}") for j in range(len(coef))]
    ).first()
    entries = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.lit(float(c)) * (x[j] - F.lit(float(means[f"m{j}"] or 0.0)))).alias("shap"),
        )
        for j, (name, c) in enumerate(zip(feature_names, coef))
    ]
    return rows.select(row_id, F.explode(F.array(*entries)).alias("e")).select(
        F.col(row_id).alias("row_id"), "e.feature", "e.shap"
    )


def shap_summary(attributions: DataFrame) -> DataFrame:
    """Mean |shap| per feature, ranked from 1 (ties by name)."""
    from pyspark.sql import Window

    agg = attributions.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    w = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def coalitions(d: int, n_samples: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Feature coalitions (0/1 masks) and the weight of each in the regression.

    All masks of a size are listed while they fit the budget, smallest and largest
    sizes first, each with its Shapley-kernel weight.  For the other sizes masks are
    drawn in proportion to that weight with their complements, so every draw stands for an equal share of
    what these sizes weigh together.
    """
    rng = np.random.default_rng(seed)
    masks, weights = [], []
    left = sorted(range(1, d), key=lambda s: min(s, d - s))
    while left and len(masks) + math.comb(d, left[0]) <= n_samples:
        s = left.pop(0)
        for c in combinations(range(d), s):
            masks.append(np.isin(np.arange(d), c).astype(float))
            weights.append(kernel_weight(d, s))
    draws = n_samples - len(masks)
    if left and draws > 0:
        of_size = np.array([kernel_weight(d, s) * math.comb(d, s) for s in left])
        for s in rng.choice(left, size=-(-draws // 2), p=of_size / of_size.sum()):
            drawn = np.isin(np.arange(d), rng.choice(d, size=s, replace=False)).astype(float)
            masks += [drawn, 1 - drawn]  # errors of a mask and its complement cancel in part
        weights += [of_size.sum() / draws] * draws
    return np.array(masks[: len(weights)]).reshape(-1, d), np.array(weights)


def kernel_weight(d: int, s: int) -> float:
    return (d - 1) / (math.comb(d, s) * s * (d - s))


def kernel_shap(
    spark: SparkSession,
    explained: DataFrame,
    background: np.ndarray,
    predict,
    feature_names: list[str],
    n_coalitions: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Model-agnostic Shapley values by weighted linear regression over coalitions.

    ``explained`` has ``row_id`` and ``features`` (array); ``background`` is a
    small matrix of reference rows; ``predict`` maps a DataFrame with a
    ``features`` vector column to one with a ``score`` column.  Every
    (row, coalition, background row) is one synthetic row scored by the model
    in Spark; the per-row regression runs in ``applyInPandas``.
    """
    d = len(feature_names)
    masks, weights = coalitions(d, n_coalitions, seed)
    full = np.vstack([np.zeros(d), np.ones(d), masks])
    mask_lit = F.array(
        *[F.struct(F.lit(i).alias("mask_id"), F.array(*[F.lit(float(v)) for v in m]).alias("mask")) for i, m in enumerate(full)]
    )
    bg_lit = F.array(*[F.array(*[F.lit(float(v)) for v in r]) for r in background])
    pick = lambda x, mb: F.when(mb[0] > 0, x).otherwise(mb[1])
    synth = (
        explained.select("row_id", "features")
        .withColumn("m", F.explode(mask_lit))
        .withColumn("bg", F.explode(bg_lit))
        .select(
            "row_id",
            F.col("m.mask_id").alias("mask_id"),
            F.zip_with("features", F.zip_with("m.mask", "bg", lambda m, b: F.array(m, b)), pick).alias("features"),
        )
    )
    scored = predict(synth).groupBy("row_id", "mask_id").agg(F.avg("score").alias("v"))
    masks_np = full

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        v = pdf.set_index("mask_id")["v"]
        f0, f1 = float(v.get(0, 0.0)), float(v.get(1, 0.0))
        ids = [i for i in range(2, len(masks_np)) if i in v.index]
        Z = masks_np[ids]
        y = v.loc[ids].to_numpy() - f0
        w = weights[np.array(ids) - 2]
        # Enforce sum(phi) = f1 - f0 by eliminating the last coefficient.
        A = Z[:, :-1] - Z[:, [-1]]
        b = y - Z[:, -1] * (f1 - f0)
        sw = np.sqrt(w)
        sol, *_ = np.linalg.lstsq(A * sw[:, None], b * sw, rcond=None)
        phi = np.append(sol, (f1 - f0) - sol.sum())
        return pd.DataFrame(
            {"row_id": pdf["row_id"].iloc[0], "feature": feature_names, "shap": phi, "base_value": f0}
        )

    return scored.groupBy("row_id").applyInPandas(
        solve, "row_id bigint, feature string, shap double, base_value double"
    )
