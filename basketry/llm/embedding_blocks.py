"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors of cosine c lie at squared distance 2 - 2c.  After a rotation their coordinates
are split into low-dimensional blocks.  If two vectors are that close, in at least one block
they are within that block's proportional share of the squared distance.  A range join of
each block under its share therefore finds every pair; the union is verified by the cosine
in double precision.

A block is joined in strips of its first coordinate.  A strip compares its own vectors with
each other and with those that lie within the radius below it.  Large strips are cut into
chunks whose pairs are separate groups, so that no task holds more than two chunks.  A group
returns a row per linked vector, its number of links and a group-wide root, not the pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.session import cut_lineage

#: Coordinates of a block, vectors of a chunk, and vectors compared at a time.
BLOCK, CHUNK, TILE = 8, 20_000, 2_048
SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """The same random rotation for every vector; it spreads distances evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(20).standard_normal((size, size)))[0]


def _units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column in double precision, scaled to length 1."""
    flat = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps very large and small ones in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _shares(size: int, cosine: float) -> tuple[list[slice], np.ndarray]:
    """The blocks and the squared distance each may hold."""
    blocks = [slice(i, min(i + BLOCK, size)) for i in range(0, size, BLOCK)]
    return blocks, np.array([(2 - 2 * cosine) * (b.stop - b.start) / size for b in blocks]) + SLACK


def _strips(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector the strips it lies in (own) or just below."""
    for batch in batches:
        if not batch.num_rows:
            continue
        turned = _units(batch.column(1))
        turned = turned @ rotation(turned.shape[1])
        for b, (block, share) in enumerate(zip(*_shares(turned.shape[1], cosine), strict=True)):
            first, radius = turned[:, block.start], math.sqrt(share)
            strip = np.floor(first / (2 * radius)).astype(np.int64)
            below = np.flatnonzero(first + radius >= (strip + 1) * 2 * radius)
            rows = np.concatenate([np.arange(len(first)), below])
            columns = [
                *[c.take(pa.array(rows)) for c in batch.columns],
                pa.array(np.full(len(rows), b, np.int32)),
                pa.array(np.concatenate([strip, strip[below] + 1]).astype(np.int32)),
                pa.array(np.arange(len(rows)) < len(first)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "copies", "block", "strip", "own"])


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For rows linked by a-b the smallest row they reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Links within a group: id, links (copies counted), root id."""
    group = group.sort_by("id").combine_chunks()
    ids = group["id"].to_numpy()
    units = _units(group["vector"].combine_chunks())
    copies, own, side = (np.asarray(group[c]) for c in ("copies", "own", "side"))
    b, first, second = group["block"][0].as_py(), group["i"][0].as_py(), group["j"][0].as_py()
    turned = units @ rotation(units.shape[1])
    blocks, shares = _shares(units.shape[1], cosine)
    part = turned[:, blocks[b]]
    half = (part**2).sum(axis=1)[:, None] / 2
    one = np.ones_like(half)
    left = np.hstack([part, -half, one]).astype(np.float32)
    right = np.hstack([part, one, -half]).astype(np.float32).T  # left @ right is minus half the squared distance
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    rows_a, rows_b = np.flatnonzero(side == first), np.flatnonzero(side == second)
    for x in range(0, len(rows_a), TILE):
        for y in range(x if first == second else 0, len(rows_b), TILE):
            ra, rb = rows_a[x : x + TILE], rows_b[y : y + TILE]
            i, j = np.nonzero(left[ra] @ right[:, rb] >= -(shares[b] + 1e-5) / 2)
            i, j = ra[i], rb[j]
            once = (own[i] | own[j]) & ((i < j) | (first != second))
            i, j = i[once], j[once]
            for k in range(0, len(i), 100_000):
                p, q = i[k : k + 100_000], j[k : k + 100_000]
                near = np.einsum("ij,ij->i", units[p], units[q]) >= cosine
                p, q = p[near], q[near]
                gaps = np.add.reduceat((turned[p] - turned[q]) ** 2, [s.start for s in blocks], axis=1)
                mine = np.argmax(gaps <= shares, axis=1) == b  # a pair counts in the first block that finds it
                found_a.append(p[mine])
                found_b.append(q[mine])
    a, c = np.concatenate(found_a), np.concatenate(found_b)
    links = np.bincount(a, copies[c], len(ids)) + np.bincount(c, copies[a], len(ids))
    linked = np.flatnonzero(links)
    columns = [ids[linked], links[linked].astype(np.int64), ids[_roots(a, c, len(ids))[linked]]]
    return pa.table(dict(zip(("id", "links", "root"), columns, strict=True)))


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of vec_id and embedding: vec_id, n_links, component_id, kept.

    Vectors are linked from ``cosine`` on.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest reachable id and ``kept`` marks its own row.
    Equal vectors are compared once and count as often as they occur.  A vector that is
    NULL, empty, zero, holds a NULL or non-finite component or has another length than most
    links with nothing.  Extra columns are ignored.
    """
    e = F.col("embedding")
    fine = (F.size(e) > 0) & F.forall(e, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(fine, e).alias("embedding"))
    usual = rows.filter("embedding IS NOT NULL").groupBy(F.size("embedding").alias("n")).count()
    usual = usual.orderBy(F.desc("count"), "n").first()
    key = F.when(F.size("embedding") == (usual["n"] if usual else 0), F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    rows = rows.withColumn("key", key)
    classes = rows.filter("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.first("embedding").alias("vector"), F.count(F.lit(1)).alias("copies")
    )
    classes = cut_lineage(classes)
    schema = f"id long, vector {classes.schema['vector'].dataType.simpleString()}, copies long, block int, strip int, own boolean"
    strips = cut_lineage(
        classes.select("id", "vector", "copies").mapInArrow(functools.partial(_strips, cosine=cosine), schema)
    )
    # A strip is a piece of the interval from -1 to 1, so their number has a bound.
    sizes = strips.groupBy("block", "strip").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    side = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    dealt = strips.join(F.broadcast(sizes), ["block", "strip"]).withColumn("side", side)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}).drop("other", "chunks")
    compare = functools.partial(_compare, cosine=cosine)
    found = cut_lineage(
        dealt.groupBy("block", "strip", "i", "j").applyInArrow(lambda t: compare(t), "id long, links long, root long")
    )
    groups = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.select("key", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    out = rows.select("vec_id", "key").join(known, "key", "left")
    component = F.coalesce("component", "id", "vec_id")
    return out.select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
