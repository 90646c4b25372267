"""SimHash near-duplicates by pivot distance tables.

A fingerprint holds for each of 64 bits what most shingle hashes of the text say.
Distinct fingerprints that agree in two of four 16-bit blocks become candidates, which
loses no pair of up to two differing bits.  For each fingerprint the distances to many
reference fingerprints are computed once; by the triangle inequality two fingerprints
cannot be closer than the largest difference of these distances, which discards nearly
all candidates before their own distance is taken.

Where many distinct fingerprints share two blocks, as in a large group of near copies,
pairs would grow with the square of the group.  Those are linked through the fingerprints
that lie one bit away, of which two linked ones always share one.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.session import cut_lineage

BLOCKS, BLOCK_BITS = 4, 16
#: Reference fingerprints, drawn once; a table row packs eight distances in a long.
REFERENCES = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(24)]
#: Distinct fingerprints that share two blocks are compared pair by pair up to this many.
PAIRWISE = 32


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lowered.  A text shorter than a shingle is one shingle.  A bit is set when
    more than half of the shingles' XXH64 (seed 42) have it, repeats counted.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*shifted, strict=False))]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        values = pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc_id", "fp"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``fp`` of every row; a NULL text counts as empty."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(functools.partial(_fingerprints, shingle=shingle), "doc_id long, fp long")


def _block(i: int) -> Column:
    return F.call_function("shiftrightunsigned", "fp", F.lit(i * BLOCK_BITS)).bitwiseAND(F.lit(2**BLOCK_BITS - 1))


def _distances(fp: Column) -> list[Column]:
    """The row of the pivot table: distances to the references, eight in each long."""
    packed = []
    for i in range(0, len(REFERENCES), 8):
        parts = [
            F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(r))).cast("long"), 8 * j) for j, r in enumerate(REFERENCES[i : i + 8])
        ]
        packed.append(functools.reduce(lambda a, b: a.bitwiseOR(b), parts))
    return packed


def _coordinates_within(a: str, b: str, bits: int) -> Column:
    """True when no distance to a reference differs by more than ``bits``."""
    at = lambda side, i: F.shiftright(F.col(f"{side}.p{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(127))
    near = [F.abs(at(a, i) - at(b, i)) <= bits for i in range(len(REFERENCES))]
    return functools.reduce(lambda x, y: x & y, near)


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` (at most 2).

    Pairs come from blocks that agree; groups too large to compare pair by pair are
    connected exactly through shared neighbours.
    """
    if not 0 <= max_bits <= BLOCKS - 2:
        raise ValueError("two agreeing blocks are certain for up to two differing bits only")
    table = distinct.select("fp", *[d.alias(f"p{i}") for i, d in enumerate(_distances(F.col("fp")))])
    pairs = list(combinations(range(BLOCKS), 2))
    keys = F.array(
        *[F.struct(F.lit(k).alias("k"), _block(i).alias("x"), _block(j).alias("y")) for k, (i, j) in enumerate(pairs)]
    )
    keyed = table.withColumn("key", F.explode(keys))
    shared = cut_lineage(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    keyed = cut_lineage(keyed.join(shared, "key"))
    few = keyed.filter(F.col("n") <= PAIRWISE)
    apart = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    close = (
        few.alias("a")
        .join(
            few.alias("b"),
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.fp") < F.col("b.fp"))
            & _coordinates_within("a", "b", max_bits)
            & (apart <= max_bits),
        )
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
    )
    many = keyed.filter(F.col("n") > PAIRWISE).select("fp").distinct()
    return close.unionByName(_linked_by_neighbours(many, max_bits))


def _linked_by_neighbours(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Edges among fingerprints of a crowd, at most 65 for each.

    Two fingerprints differ in at most two bits exactly when a third one, or one of them,
    is at most one bit away from both.  For one bit, the third is one of the two.
    """
    flips = F.array(*[F.lit(0).cast("long")] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    near = crowd.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"), (F.col("flip") == 0).alias("own")
    )
    if max_bits == 0:
        return near.limit(0).select(F.col("fp").alias("a"), F.col("fp").alias("b"))
    hub = F.min("fp") if max_bits == 2 else F.min(F.when(F.col("own"), F.col("fp")))
    hubs = near.groupBy("near").agg(hub.alias("hub"), F.collect_list("fp").alias("fps")).filter("hub IS NOT NULL AND size(fps) > 1")
    return hubs.select(F.col("hub").alias("a"), F.explode("fps").alias("b")).filter("a != b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the own one included.  Texts that are NULL or without
    words share the fingerprint zero and are linked like any other.  Repeated rows stay.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(distinct, max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    named = named.withColumn("component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    class_ids = named.join(least, "component").select("fp", "component_id")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(class_ids, "fp").select("doc_id", hexed.alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Documents without an id stay.  Of repeated rows one stays.
    """
    groups = cut_lineage(near_duplicates(docs, shingle, max_bits).select("doc_id", "component_id"))
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    repeated = cut_lineage(groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    kept = docs.join(dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
