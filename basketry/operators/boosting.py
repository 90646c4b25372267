"""Gradient-boosted trees on histograms, many fits at a time.

A search fits some dozens of small models on the same rows.  Features are cut into at most 255
bins and packed, one byte each, into blocks of rows; Spark sends every fit its copy of the
blocks and runs the fits side by side, one task each.  A fit holds all its rows: about 35 bytes
and 4 for each feature a row, so 70 MB for a million rows of eight features.

Trees grow by their best split up to 31 leaves.  A split's gain is that of the second-order
expansion of the loss, with ``l2_regularization`` added to every leaf's curvature.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.explain import Tree, tree_predict

BINS, MOST_LEAVES, LEAST_CURVATURE = 255, 31, 1e-3
#: Rounds without progress after which a model with watched rows is finished.
PATIENCE, LEAST_PROGRESS = 10, 1e-7

BLOCKS = "bins binary, label binary, fold binary"
SCORES = "fit int, fold int, rounds int, score double"
NODES = "tree int, node int, left int, right int, feature int, threshold double, value double, cover double"


# -- losses and fold scores -----------------------------------------------------


def squared(label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of half the squared error."""
    return margin - label, np.ones_like(label)


def logistic(label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log loss."""
    p = 1 / (1 + np.exp(-margin))
    return p - label, p * (1 - p)


def start_of(loss, label: np.ndarray) -> float:
    """The best constant margin."""
    mean = float(label.mean())
    if loss is squared:
        return mean
    mean = min(max(mean, 1e-9), 1 - 1e-9)
    return float(np.log(mean / (1 - mean)))


def mean_loss(loss, label: np.ndarray, margin: np.ndarray) -> float:
    """Half the mean squared error or the mean log loss; minus infinity without rows."""
    if not len(label):
        return -np.inf
    each = (label - margin) ** 2 / 2 if loss is squared else np.logaddexp(0, margin) - label * margin
    return float(each.mean())


def _stalled(losses: list[float]) -> bool:
    """Whether none of the last ``PATIENCE`` losses is below the one before them."""
    if len(losses) <= PATIENCE or losses[0] == -np.inf:
        return False
    return min(losses[-PATIENCE:]) >= losses[-PATIENCE - 1] - LEAST_PROGRESS


def mean_absolute_error(label: np.ndarray, margin: np.ndarray) -> float:
    return float(np.abs(label - margin).mean())


def average_precision(label: np.ndarray, margin: np.ndarray) -> float:
    """Precision at each distinct score, weighted by the recall it adds; 0 without positives."""
    order = np.argsort(-margin, kind="stable")
    hits = np.cumsum(label[order])
    last = np.flatnonzero(np.append(np.diff(margin[order]) != 0, True))
    hits, taken = hits[last], last + 1
    return float((np.diff(hits, prepend=0) * hits / taken).sum() / hits[-1]) if hits[-1] else 0.0


# -- one fit --------------------------------------------------------------------


@dataclass(order=True)
class _Leaf:
    """A leaf that can be split; the best gain is the smallest."""

    loss_change: float
    node: int
    depth: int
    at: int
    rows: np.ndarray
    held: np.ndarray
    sums: np.ndarray


class Fit:
    """Boosted trees on packed rows; ``held`` rows are only predicted."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, held: np.ndarray, loss, setting: dict):
        self.n_features = bins.shape[1]
        self.places = bins + np.arange(self.n_features, dtype=np.int32) * (BINS + 1)
        self.label, self.loss, self.setting = label, loss, setting
        self.rows, self.held = np.flatnonzero(~held), np.flatnonzero(held)
        self.start = start_of(loss, label[self.rows])
        self.margin = np.full(len(label), self.start)

    def _sums(self, rows: np.ndarray) -> np.ndarray:
        """Gradient, curvature and number of rows in every bin of every feature."""
        places, size = self.places[rows].ravel(), self.n_features * (BINS + 1)
        spread = lambda x: np.repeat(x[rows], self.n_features)
        count = np.bincount(places, minlength=size).astype(float)
        gradient = np.bincount(places, spread(self.gradient), size)
        curvature = count if self.loss is squared else np.bincount(places, spread(self.curvature), size)
        return np.stack([gradient, curvature, count]).reshape(3, self.n_features, BINS + 1)

    def _best_split(self, sums: np.ndarray) -> tuple[float, int]:
        """Gain of a leaf's best split and its place, of equal ones the first; 0 if none is allowed."""
        l2, least = self.setting["l2_regularization"], self.setting["min_samples_leaf"]
        gradient, curvature, count = sums.cumsum(2)
        whole = [s[0, -1] for s in (gradient, curvature, count)]
        enough = (count >= least) & (count <= whole[2] - least) & (sums[2] > 0)
        at = np.flatnonzero(enough)
        g, h = gradient.ravel()[at], curvature.ravel()[at]
        other = whole[1] - h
        curved = (h >= LEAST_CURVATURE) & (other >= LEAST_CURVATURE)
        if not curved.any():
            return 0.0, 0
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(curved, g * g / (h + l2) + (whole[0] - g) ** 2 / (other + l2), -np.inf)
        best = int(gain.argmax())
        return float(gain[best] - whole[0] ** 2 / (whole[1] + l2)), int(at[best])

    def grow(self) -> dict[str, list]:
        """Add one tree and return its nodes; thresholds are bins."""
        rate, l2 = self.setting["learning_rate"], self.setting["l2_regularization"]
        deepest = self.setting["max_depth"] or MOST_LEAVES
        self.gradient, self.curvature = self.loss(self.label, self.margin)
        nodes = {k: [] for k in ("left", "right", "feature", "threshold", "value", "cover")}
        open_: list[_Leaf] = []

        def add(rows: np.ndarray, held: np.ndarray, sums: np.ndarray, depth: int) -> None:
            gain, at = self._best_split(sums) if depth < deepest else (0.0, 0)
            gradient, curvature, count = sums[:, 0].sum(1)
            value = -rate * gradient / max(curvature + l2, LEAST_CURVATURE)
            leaf = _Leaf(-gain, len(nodes["left"]), depth, at, rows, held, sums)
            for k, v in zip(nodes, (-1, -1, -1, 0, value, count)):
                nodes[k].append(v)
            heapq.heappush(open_, leaf) if gain > 0 else closed.append(leaf)

        closed: list[_Leaf] = []
        add(self.rows, self.held, self._sums(self.rows), 0)
        while open_ and len(open_) + len(closed) < MOST_LEAVES:
            leaf = heapq.heappop(open_)
            feature, cut = divmod(leaf.at, BINS + 1)
            low, held_low = (self.places[r, feature] <= leaf.at for r in (leaf.rows, leaf.held))
            rows, held = (leaf.rows[low], leaf.rows[~low]), (leaf.held[held_low], leaf.held[~held_low])
            small = int(len(rows[1]) < len(rows[0]))
            few = self._sums(rows[small])
            sums = (few, leaf.sums - few) if small == 0 else (leaf.sums - few, few)
            n = len(nodes["left"])
            for k, v in (("left", n), ("right", n + 1), ("feature", feature), ("threshold", cut)):
                nodes[k][leaf.node] = v
            for side in (0, 1):
                add(rows[side], held[side], sums[side], leaf.depth + 1)
        for leaf in [*open_, *closed]:
            for part in (leaf.rows, leaf.held):
                self.margin[part] += nodes["value"][leaf.node]
        return nodes


# -- many fits in Spark ---------------------------------------------------------


def bin_edges(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Upper edges of at most 255 bins of about equal size for each of ``width`` features."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.col("features")[i], shares, 10_000) for i in range(width)]).first()
    return [np.unique(np.array(f or [0.0])) for f in found]


def pack(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Blocks of rows with one byte a feature, from columns features, label and fold."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(edges))
            bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], 1).astype(np.uint8)
            label = batch.column(1).to_numpy(zero_copy_only=False).astype("<f8")
            fold = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int8)
            parts = [pa.array([p.tobytes()], pa.binary()) for p in (bins, label, fold)]
            yield pa.RecordBatch.from_arrays(parts, names=["bins", "label", "fold"])

    return rows.select("features", F.col("label").cast("double"), F.col("fold").cast("int")).mapInArrow(blocks, BLOCKS)


def _unpack(batches: Iterator[pa.RecordBatch], width: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The fit's number and its rows, whole."""
    fit, parts = None, ([], [], [])
    for batch in batches:
        for row in batch.to_pylist():
            fit = row["fit"]
            for part, name, kind in zip(parts, ("bins", "label", "fold"), (np.uint8, "<f8", np.int8)):
                part.append(np.frombuffer(row[name], kind))
    if fit is None:
        return None, None, None, None
    # Blocks arrive in any order; sorting makes sums, and so ties between splits, repeatable.
    order = sorted(range(len(parts[0])), key=lambda i: (len(parts[1][i]), parts[0][i][:4096].tobytes()))
    bins, label, fold = (np.concatenate([p[i] for i in order]) for p in parts)
    return fit, bins.reshape(-1, width), label, fold


def _each_fit(blocks: DataFrame, n_fits: int) -> DataFrame:
    """Every fit's copy of the blocks, in a partition of its own."""
    fits = F.explode(F.sequence(F.lit(0), F.lit(n_fits - 1)))
    return blocks.select(fits.alias("fit"), "*").repartitionById(n_fits, F.col("fit"))


def fold_scores(blocks: DataFrame, width: int, settings: list[dict], folds: list[int], loss, score) -> list[list[float]]:
    """Score of every setting on every held-out fold.

    Settings that differ in ``max_iter`` alone share a fit, which is scored along the way.
    """
    stages = defaultdict(set)
    shared = lambda s: tuple((k, v) for k, v in s.items() if k != "max_iter")
    for s in settings:
        stages[shared(s)].add(s["max_iter"])
    fits = [(key, f) for key in stages for f in folds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, bins, label, fold = _unpack(batches, width)
        if number is None:
            return
        key, held = fits[number]
        fit, out = Fit(bins, label, fold == held, loss, dict(key)), []
        for done in range(1, max(stages[key]) + 1):
            fit.grow()
            if done in stages[key]:
                out.append((number, held, done, score(label[fit.held], fit.margin[fit.held])))
        yield pa.RecordBatch.from_pylist([dict(zip(("fit", "fold", "rounds", "score"), r)) for r in out], _arrow(SCORES))

    found = _each_fit(blocks, len(fits)).mapInArrow(run, SCORES).collect()
    scores = {(fits[r.fit], r.rounds): r.score for r in found}
    return [[scores[(shared(s), f), s["max_iter"]] for f in folds] for s in settings]


def fit_trees(blocks: DataFrame, edges: list[np.ndarray], setting: dict, loss, watched: int | None = None) -> DataFrame:
    """The nodes of a model fitted on all rows; tree 0 is the constant it starts from.

    Rows of the fold ``watched``, if there are any, are left out, and the model stops growing
    when it has not got better on them for ``PATIENCE`` rounds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, bins, label, fold = _unpack(batches, len(edges))
        if number is None:
            return
        held = fold == watched if watched is not None else np.zeros(len(label), bool)
        fit = Fit(bins, label, held, loss, setting)
        trees = [{"left": [-1], "right": [-1], "feature": [-1], "threshold": [0], "value": [fit.start], "cover": [len(fit.rows)]}]
        losses = [mean_loss(loss, label[fit.held], fit.margin[fit.held])]
        while len(trees) <= setting["max_iter"] and not _stalled(losses):
            trees.append(fit.grow())
            losses.append(mean_loss(loss, label[fit.held], fit.margin[fit.held]))
        for t, tree in enumerate(trees):
            cuts = [float(edges[f][c]) if f >= 0 else 0.0 for f, c in zip(tree["feature"], tree["threshold"])]
            columns = {"tree": [t] * len(cuts), "node": range(len(cuts)), **tree, "threshold": cuts}
            yield pa.RecordBatch.from_pydict({k: list(v) for k, v in columns.items()}, _arrow(NODES))

    return _each_fit(blocks, 1).mapInArrow(run, NODES)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "double": pa.float64()}
    return pa.schema([(n, kinds[k]) for n, k in map(str.split, schema.split(", "))])


def read_trees(nodes: DataFrame) -> list[Tree]:
    """Trees from their nodes, at most 61 for each round."""
    table = nodes.orderBy("tree", "node").toPandas()
    columns = ["left", "right", "feature", "threshold", "value", "cover"]
    return [Tree(*(g[c].to_numpy() for c in columns)) for _, g in table.groupby("tree")]


def predict(rows: DataFrame, trees: list[Tree], keep: list[str]) -> DataFrame:
    """``keep`` columns and ``margin``, the sum of the trees' values, from an array ``features``."""

    def run(batches):
        for pdf in batches:
            x = np.stack(pdf["features"].to_numpy()) if len(pdf) else np.empty((0, 1))
            yield pdf[keep].assign(margin=sum((tree_predict(t, x) for t in trees), np.zeros(len(pdf))))

    kept = rows.select(*keep, "features")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "features")
    return kept.mapInPandas(run, f"{kinds}, margin double")


def fit_predict(train: DataFrame, rows: DataFrame, keep: list[str], setting: dict, loss) -> DataFrame:
    """``keep`` columns and ``margin`` of ``rows`` from a model fitted on ``train``.

    ``train`` has the columns features (an array), label and fold; rows of fold 1 are watched.
    """
    width = train.select(F.size("features")).first()
    if width is None:
        raise ValueError("boosting needs training rows")
    edges = bin_edges(train, width[0])
    return predict(rows, read_trees(fit_trees(pack(train, edges), edges, setting, loss, watched=1)), keep)
