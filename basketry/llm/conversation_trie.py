"""The prefix trie of conversations: which openings they share, and what caching them saves.

A node is a distinct sequence of first turns.  Conversations are dealt to shards.  A shard
numbers its conversations and keeps vertical bitmaps: for each (position, turn) the set of
conversations that have this turn there, one bit each.  Depth first, a node's set meets the
sets of the next position; every meeting is a child, its bits are counted, and conversations
without a further turn are listed as ends.

Nodes of all shards are added up by a hash of their path.  What a subtree holds can't be added
up at once, as shards may share its nodes.  So each node belongs to its smallest conversation,
and a second walk counts a node only in the shard that has this one.

Shards are dealt by a hash of ``conv_id``, so a turn or opening that most conversations share
crowds no task.  The turns of one conversation are held by one task, some 100 bytes each.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter, or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage

#: Turns that a shard holds on average.
SHARD_TURNS = 50_000
ROOT = b""

COUNTED = "path binary, parent binary, depth long, chars long, first long, n_convs long, n_ends long, ends array<bigint>"
SUMS = "path binary, n_children long, n_leaves long, saved_tokens long"


class Bitmaps:
    """Vertical bitmaps over the conversations of a shard; bit 0 is the smallest ``conv_id``."""

    def __init__(self, rows: pa.Table):
        order = [("conv_id", "ascending"), ("turn", "ascending"), ("said", "ascending")]
        rows = rows.take(pc.sort_indices(rows, order, null_placement="at_start"))
        columns = (rows.column(c).to_pylist() for c in ("conv_id", "said", "chars"))
        self.ids, self.turns = [], []
        for conv_id, turns in groupby(zip(*columns), itemgetter(0)):
            self.ids.append(conv_id)
            self.turns.append([(said, chars) for _, said, chars in turns if said is not None])
        self.having, self.ending = defaultdict(int), defaultdict(int)
        for n, turns in enumerate(self.turns):
            self.ending[len(turns)] |= 1 << n
            for position, (said, _) in enumerate(turns):
                self.having[position, said] |= 1 << n

    def walk(self) -> Iterator[tuple]:
        """All nodes, parents first: path, parent, depth, chars of the last turn, members, ends."""
        todo = [(ROOT, None, 0, 0, (1 << len(self.ids)) - 1)]
        while todo:
            path, parent, depth, chars, members = todo.pop()
            ends = members & self.ending.get(depth, 0)
            yield path, parent, depth, chars, members, ends
            rest = members ^ ends
            while rest:
                said, chars = self.turns[lowest(rest)][depth]
                child = rest & self.having[depth, said]
                rest ^= child
                todo.append((hashlib.blake2b(path + said, digest_size=16).digest(), path, depth + 1, chars, child))

    def numbers(self, members: int) -> list[int]:
        """The conv_ids of a set, ascending."""
        out = []
        while members:
            out.append(self.ids[lowest(members)])
            members &= members - 1
        return out


def lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _count(rows: pa.Table) -> pa.Table:
    shard = Bitmaps(rows)
    nodes = [
        (path, parent, depth, chars, shard.ids[lowest(members)], members.bit_count(), ends.bit_count(), shard.numbers(ends))
        for path, parent, depth, chars, members, ends in shard.walk()
    ]
    return _table(nodes, [pa.binary(), pa.binary(), *[pa.int64()] * 5, pa.list_(pa.int64())], COUNTED)


def _add_up(rows: pa.Table, owners: pa.Table) -> pa.Table:
    """Children, leaves and saved characters below each node, as far as this shard owns them."""
    shard = Bitmaps(rows)
    number = {conv_id: n for n, conv_id in enumerate(shard.ids)}
    leaves, since = 0, defaultdict(int)
    for o in owners.to_pylist():
        bit = 1 << number[o["conv_id"]]
        since[o["owns_from"]] |= bit
        leaves |= bit if o["has_leaf"] else 0
    depths = sorted(since)
    owning = [0, *accumulate((since[d] for d in depths), or_)]
    owners_at = lambda depth: owning[bisect_right(depths, depth)]
    nodes, saved = [], defaultdict(int)
    for path, parent, depth, chars, members, ends in shard.walk():
        children = ((members ^ ends) & owners_at(depth + 1)).bit_count()
        nodes.append((path, parent, children, (members & leaves).bit_count()))
        saved[path] += chars * (members.bit_count() - bool(members & owners_at(depth)))
    for path, parent, *_ in reversed(nodes):
        if parent is not None:
            saved[parent] += saved[path]
    sums = [(path, children, n_leaves, saved[path]) for path, _, children, n_leaves in nodes]
    return _table(sums, [pa.binary(), *[pa.int64()] * 3], SUMS)


def _table(rows: list[tuple], types: list, schema: str) -> pa.Table:
    names = [c.split()[0] for c in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted conv_ids path by path; no list is held."""
    path, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        columns = (c.to_pylist() for c in batch.columns)
        for new, rows in groupby(zip(*columns), itemgetter(0)):
            ids = ",".join(str(r[1]) for r in rows).encode()
            if new == path:
                digest.update(b"," + ids)
                continue
            if digest is not None:
                yield row()
            path, digest = new, hashlib.sha256(ids)
    if digest is not None:
        yield row()


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the conversations that end at each.

    ``turns`` has conv_id, turn, role, text.  Turns are ordered by ``turn`` (NULL first), equal
    ones by a hash of what they say; repeated rows are turns of their own.  A NULL role or
    text counts as empty; rows without a conv_id belong to no conversation and are left out.
    Further columns are ignored.  ``conversations`` may list more conv_ids, which have no turn.

    Nodes: path (a hash), conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens.  The last counts characters, for each node of the
    subtree those of its last turn for every member but one.  Ends: path, conv_id.  Without
    conversations both are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), said.alias("said"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long"), *[F.lit(None).cast(t) for t in ("long", "binary", "long")])
        rows = rows.union(silent)
    rows = cut_lineage(rows.filter("conv_id is not null"))
    n_shards = -(-rows.count() // SHARD_TURNS) or 1
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(n_shards)).alias("shard")
    sharded = rows.groupBy(shard)

    counted = cut_lineage(sharded.applyInArrow(_count, COUNTED))
    nodes = cut_lineage(
        counted.groupBy("path", "parent", "depth", "chars").agg(
            F.min("first").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")
        )
    )
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"), F.max(F.col("n_convs") == F.col("n_ends")).alias("has_leaf")
    )
    sums = sharded.cogroup(owners.groupBy(shard)).applyInArrow(_add_up, SUMS).groupBy("path")
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    parents = nodes.filter("n_convs > n_ends").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums, "path").join(parents, "parent", "left")
    return (
        whole.select("path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        counted.select("path", F.explode("ends").alias("conv_id")),
    )


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at each path, ascending and joined by commas."""
    ordered = ends.repartition("path").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(_digests, "path binary, ends_sha256 string")
