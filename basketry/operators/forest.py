"""Random forests of deep trees on histograms, fitted and applied side by side.

Features are cut into at most 255 bins and packed, one byte each, into blocks of rows.  Every
task gets the training blocks and a share of the trees; it then reads the rows to predict block
by block and adds up its trees' values.  Trees so never leave the task that grew them, however
many leaves they have.  A task holds the training rows: about 60 bytes and one for each feature a row.

A tree grows level by level, all its nodes at once.  The best split has the largest sum of
S^2 / W over both sides, with W the weight and S the weighted labels: it leaves the least squared
error, and for labels 0 and 1 the least Gini impurity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.boosting import bin_edges
from basketry.session import cut_lineage

#: The deepest level, and the tasks that share the trees.
MOST_DEPTH, TASKS = 30, 40
LEAST_GAIN = 1e-9


def _best_cuts(x, node, weight, value, sums, tried) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and last lower bin of every node's best split; gain 0 if there is none."""
    rows, n_nodes = np.arange(len(x)), len(sums[0])
    ends = np.cumsum(np.bincount(node, minlength=n_nodes))
    before = ends - np.diff(ends, prepend=0)
    whole = sums[1] ** 2 / sums[0]
    gain, feature, cut = np.zeros(n_nodes), np.zeros(n_nodes, np.int32), np.zeros(n_nodes, np.uint8)
    for f in tried.T:
        order = (node << 8 | x[rows, f[node]]) << 32 | rows
        order.sort()
        place, at = order >> 32, order & 0xFFFFFFFF
        last = np.flatnonzero(np.append(place[1:] != place[:-1], True))
        last = last[last + 1 < ends[place[last] >> 8]]  # a node's highest bin has nothing above it
        if not len(last):
            continue
        owner = place[last] >> 8
        low = [np.concatenate([[0.0], np.cumsum(part[at])]) for part in (weight, value)]
        w, s = (total[last + 1] - total[before[owner]] for total in low)
        found = s * s / w + (sums[1][owner] - s) ** 2 / (sums[0][owner] - w) - whole[owner]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        top = np.full(n_nodes, -np.inf)
        top[owner[first]] = np.maximum.reduceat(found, first)
        best = np.flatnonzero((found == top[owner]) & (found > gain[owner]))[::-1]  # of equal ones the lowest stays
        chosen = owner[best]
        cut[chosen], feature[chosen] = place[last[best]] & 255, f[chosen]
        gain[chosen] = found[best]
    return gain, feature, cut


def grow(x: np.ndarray, label: np.ndarray, weight: np.ndarray, n_tried: int, rng) -> tuple[np.ndarray, ...]:
    """One tree on a bootstrap sample: left child (-1: leaf; the right one follows it), feature, cut and value of its nodes."""
    drawn = np.bincount(rng.integers(0, len(x), len(x)), minlength=len(x))
    rows = np.flatnonzero(drawn)
    x, weight = x[rows], (drawn * weight)[rows]
    value, square = weight * label[rows], weight * label[rows] ** 2
    node, n_nodes, made, levels = np.zeros(len(x), np.int64), 1, 1, []
    for depth in range(MOST_DEPTH + 1):
        sums = [np.bincount(node, part, n_nodes) for part in (weight, value, square)]
        left, feature, cut = np.full(n_nodes, -1, np.int32), np.zeros(n_nodes, np.int32), np.zeros(n_nodes, np.uint8)
        levels.append((left, feature, cut, sums[1] / sums[0]))
        # Nodes whose labels are all equal stay leaves.
        mixed = sums[2] - sums[1] ** 2 / sums[0] > LEAST_GAIN * sums[2]
        if depth == MOST_DEPTH or not mixed.any():
            break
        open_ = np.flatnonzero(mixed)
        renumbered = np.cumsum(mixed) - 1
        kept = mixed[node]
        x, weight, value, square, node = x[kept], weight[kept], value[kept], square[kept], renumbered[node[kept]]
        tried = np.tile(np.arange(x.shape[1]), (len(open_), 1))
        if n_tried < x.shape[1]:
            tried = rng.random(tried.shape).argsort(1)[:, :n_tried]
        gain, feature[open_], cut[open_] = _best_cuts(x, node, weight, value, [s[open_] for s in sums[:2]], tried)
        split = gain > LEAST_GAIN * sums[2][open_]
        if not split.any():
            break
        child = 2 * (np.cumsum(split) - 1)
        left[open_[split]] = made + child[split]
        kept = split[node]
        x, weight, value, square, node = x[kept], weight[kept], value[kept], square[kept], node[kept]
        above = x[np.arange(len(x)), feature[open_][node]] > cut[open_][node]
        node, n_nodes = child[node] + above, 2 * int(split.sum())
        made += n_nodes
    return tuple(np.concatenate(part) for part in zip(*levels))


def apply_tree(tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row falls into."""
    left, feature, cut, value = tree
    at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(moving := moving[left[at[moving]] >= 0]):
        here = at[moving]
        at[moving] = left[here] + (x[moving, feature[here]] > cut[here])
    return value[at]


def _bins(features: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(edges))
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], 1).astype(np.uint8)


def _training_blocks(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, weight = (batch.column(i).to_numpy(zero_copy_only=False).astype("<f8") for i in (1, 2))
            parts = [_bins(batch.column(0), edges), np.stack([label, weight])]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["bins", "labels"])

    return rows.select("features", "label", "weight").mapInArrow(blocks, "bins binary, labels binary")


def _numbered_blocks(rows: DataFrame, keep: list[str], edges: list[np.ndarray]) -> DataFrame:
    """Blocks of rows to predict, with a number and the ``keep`` columns as a list."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(b for b in batches if b.num_rows):
            kept = pa.StructArray.from_arrays(batch.columns[1:], fields=list(batch.schema)[1:])
            parts = [pa.array([first + i]), pa.array([_bins(batch.column(0), edges).tobytes()], pa.binary())]
            parts.append(pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept))
            yield pa.RecordBatch.from_arrays(parts, names=["block", "bins", "kept"])

    kind = rows.select(*keep).schema.simpleString()
    return rows.select("features", *keep).mapInArrow(blocks, f"block bigint, bins binary, kept array<{kind}>")


def predict(train: DataFrame, rows: DataFrame, keep: list[str], n_trees: int, n_tried: int, seed: int = 42) -> DataFrame:
    """``keep`` columns and ``prediction``, the mean of the trees' values, for every row of ``rows``.

    ``train`` has the columns features (an array), label and weight.
    """
    width = train.select(F.size("features")).first()
    if width is None:
        raise ValueError("a forest needs training rows")
    edges = bin_edges(train, width[0])
    asked = cut_lineage(_numbered_blocks(rows, keep, edges))
    none = F.lit(None)
    both = _training_blocks(train, edges).select(none.cast("bigint").alias("block"), "bins", "labels")
    both = both.unionByName(asked.select("block", "bins", none.cast("binary").alias("labels")))
    shares = F.explode(F.sequence(F.lit(0), F.lit(TASKS - 1)))
    # Training blocks come first, in an order of their own, so that every run draws the same rows.
    dealt = both.select(shares.alias("share"), "*").repartitionById(TASKS, F.col("share"))
    dealt = dealt.sortWithinPartitions(F.col("block").asc_nulls_first(), F.xxhash64("bins", "labels"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, trees = [], []
        for row in (r for b in batches for r in b.to_pylist()):
            x = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(edges))
            if row["block"] is None:
                parts.append((x, np.frombuffer(row["labels"], "<f8").reshape(2, -1)))
                continue
            if not trees:
                known, (label, weight) = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], 1)
                trees = [
                    grow(known, label, weight, n_tried, np.random.default_rng([seed, t]))
                    for t in range(row["share"], n_trees, TASKS)
                ]
            total = sum((apply_tree(t, x) for t in trees), np.zeros(len(x)))
            yield pa.RecordBatch.from_pydict({"block": [row["block"]], "total": [total]})

    totals = dealt.mapInArrow(run, "block bigint, total array<double>").groupBy("block").agg(F.collect_list("total").alias("_totals"))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    start = F.transform("kept", lambda _: F.lit(0.0))
    mean = F.transform(F.aggregate("_totals", start, add), lambda x: x / n_trees)
    pairs = F.zip_with("kept", mean, lambda k, p: F.struct(k.alias("kept"), p.alias("prediction")))
    scored = asked.select("block", "kept").join(totals, "block").select(F.inline(pairs))
    return scored.select("kept.*", "prediction")
