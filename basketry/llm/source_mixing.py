"""Mix sources to target weights with a low-discrepancy schedule of token blocks.

Every slot of the schedule is a golden-ratio point; the cumulative target shares
map it to a source, so that any stretch of the schedule already holds the sources
in about their target proportions.  A source's documents stand in shuffled order as
one stream of words, repeated as often as its target asks, and the stream is cut
into equal blocks, one for each of the source's slots.

No step gathers a whole source in one task: running sums are taken in ranges of the
shuffled order, whose totals form a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.text import count_words
from basketry.session import bounded_broadcast, cut_lineage

GOLDEN = 0.6180339887498949
#: Words of a slot, and the number of slots below which slots hold fewer words.
BLOCK_WORDS, LEAST_SLOTS = 4096, 65_536
#: Ranges of the shuffled order, and of the unit interval when points meet shares.
RANGES = 4096


def order_key(seed: int) -> Column:
    """The shuffled order of documents: a hash of ``doc_id`` that every run repeats."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, size in words and place in the shuffled order, without the texts."""
    rows = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), order_key(seed).alias("_h"))
    return rows.withColumn("_range", F.shiftright("_h", 52).cast("int"))


def source_targets(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Target words of each source: source, source_size, target, low and high share.

    Weights repeat over the sources in code-point order, NULL last.  Targets sum to
    all words.  None exceeds ``max_repeats`` times the source's words; what is cut off
    goes to the others by weight.  One row per source passes through one task.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    picks = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_n", F.row_number().over(names) - 1)
        .withColumn("_w", F.get(picks, F.col("_n") % len(weights)))
        .withColumn("_cap", (F.col("source_size") * max_repeats).cast("double"))
    )
    # Sources reach their limits in this order while the level (words per unit of weight) rises.
    fill = Window.orderBy(F.col("_cap") / F.col("_w"), "_n")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(onward)
    levelled = sources.withColumn("_total", total).withColumn("_level", level)
    top = F.max(F.when(F.col("_cap") >= F.col("_w") * F.col("_level"), F.col("_level"))).over(everything)
    filled = levelled.withColumn("target", F.least("_cap", F.col("_w") * F.coalesce(top, F.lit(0.0))))
    share = F.sum("target").over(names.rowsBetween(Window.unboundedPreceding, 0)) / F.greatest("_total", F.lit(1))
    return filled.withColumn("_high", share).select(
        "source",
        "source_size",
        "target",
        (F.col("_high") - F.col("target") / F.greatest("_total", F.lit(1))).alias("_low"),
        "_high",
    )


def slots(targets: DataFrame, n_slots: int) -> DataFrame:
    """The schedule: slot, source, block (rank of the slot among those of its source).

    A source whose share is too small to meet a point gets one slot in its place.
    """
    spark = targets.sparkSession
    points = spark.range(n_slots).select(F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1.0).alias("_u"))
    points = points.withColumn("_cell", F.floor(F.col("_u") * RANGES))
    spread = targets.filter("target >= 1").withColumn(
        "_cell", F.explode(F.sequence(F.floor(F.col("_low") * RANGES), F.floor(F.col("_high") * RANGES)))
    )
    met = points.join(spread, "_cell").filter("_u >= _low AND _u < _high").select("slot", "source")
    late = targets.filter("target >= 1").join(
        met.select(F.col("source").alias("_s")).distinct(), F.col("source").eqNullSafe(F.col("_s")), "left_anti"
    )
    met = met.unionByName(late.select(F.floor(F.col("_low") * n_slots).alias("slot"), "source"))
    met = met.withColumn("_range", F.floor(F.col("slot") / RANGES))
    offsets = _range_offsets(met, F.count(F.lit(1)))
    inside = Window.partitionBy("source", "_range").orderBy("slot")
    return _with_offsets(met.withColumn("_in", F.row_number().over(inside) - 1), offsets).select(
        "slot", "source", (F.col("_before") + F.col("_in")).alias("block")
    )


def _range_offsets(rows: DataFrame, total: Column) -> DataFrame:
    """What each source has before each range: source, range and sum of the ranges before."""
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "_range").agg(total.alias("_sum"))
    return sums.select(
        F.col("source").alias("_s"),
        F.col("_range").alias("_r"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )


def _with_offsets(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    return rows.join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))


def schedule(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix: which words of which document each slot holds.

    Columns: slot, source, doc_id, first_word, n_words, and ``_at``, the document's
    first word in its source's stream.  A document longer than a block or at its edge
    lies in several slots, one with a repeated source in several passes.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    words = max(1, min(BLOCK_WORDS, total // LEAST_SLOTS))
    plan = cut_lineage(slots(targets, -(-total // words)))
    per_source = plan.groupBy(F.col("source").alias("_s")).agg(F.count(F.lit(1)).alias("_slots"))
    blocks = bounded_broadcast(targets, targets.count()).join(per_source, F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_src"),
        "source_size",
        F.floor("target").alias("_take"),
        F.ceil(F.floor("target") / F.col("_slots")).alias("_words"),
    )
    inside = Window.partitionBy("source", "_range").orderBy("_h", "doc_id", "size")
    placed = _with_offsets(
        rows.withColumn("_in", F.sum("size").over(inside) - F.col("size")), _range_offsets(rows, F.sum("size"))
    ).withColumn("_at", F.col("_before") + F.col("_in"))
    passes = placed.join(bounded_broadcast(blocks, targets.count()), F.col("source").eqNullSafe(F.col("_src"))).withColumn(
        "_pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("_take") - 1) / F.col("source_size"))))
    )
    spans = (
        passes.withColumn("_from", F.col("_pass") * F.col("source_size") + F.col("_at"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), "_take"))
        .filter("_to > _from")
        .withColumn("block", F.explode(F.sequence(F.expr("_from div _words"), F.expr("(_to - 1) div _words"))))
    )
    pieces = spans.select(
        F.col("source").alias("_s"),
        F.col("block").alias("_b"),
        "doc_id",
        "_at",
        (F.greatest("_from", F.col("block") * F.col("_words")) - F.col("_from")).alias("first_word"),
        (
            F.least("_to", (F.col("block") + 1) * F.col("_words")) - F.greatest("_from", F.col("block") * F.col("_words"))
        ).alias("n_words"),
    )
    return plan.join(pieces, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b"))).select(
        "slot", "source", "doc_id", "first_word", "n_words", "_at"
    )


def taken_words(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Per document what the mix takes: doc_id, source, size, source_size, target, taken, passes.

    ``taken`` counts words with repeats, ``passes`` whole documents (rounded).  A NULL
    text or one without words takes nothing; NULL sources are one source; repeated rows
    are documents of their own.  Extra columns of ``docs`` are ignored.
    """
    rows = cut_lineage(sized(docs, seed))
    targets = cut_lineage(source_targets(rows, weights, max_repeats))
    used = schedule(rows, targets).groupBy("source", "_at").agg(F.sum("n_words").alias("_got"))
    inside = Window.partitionBy("source", "_range").orderBy("_h", "doc_id", "size")
    placed = _with_offsets(
        rows.withColumn("_in", F.sum("size").over(inside) - F.col("size")), _range_offsets(rows, F.sum("size"))
    ).withColumn("_place", F.when(F.col("size") > 0, F.col("_before") + F.col("_in")))
    got = placed.drop("_s").join(
        used.withColumnRenamed("source", "_s"),
        F.col("source").eqNullSafe(F.col("_s")) & (F.col("_place") == F.col("_at")),
        "left",
    )
    taken = F.coalesce("_got", F.lit(0)).cast("long")
    sources = targets.select(F.col("source").alias("_src"), "source_size", "target")
    return got.join(bounded_broadcast(sources, sources.count()), F.col("source").eqNullSafe(F.col("_src"))).select(
        "doc_id",
        "source",
        "size",
        F.col("source_size").cast("long").alias("source_size"),
        "target",
        taken.alias("taken"),
        F.round(taken / F.greatest("size", F.lit(1))).cast("int").alias("passes"),
        "_h",
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """The documents of the mix, whole, each as often as the mix takes it.

    A source's stream is taken from its start, so one place in the shuffled order parts
    the documents taken once more from the rest: a table of one row per source decides
    for every text, and the texts are not shuffled.  Documents without words go with
    their neighbours in that order.
    """
    marks = taken_words(docs, weights, max_repeats, seed).filter("size > 0").groupBy("source")
    table = marks.agg(
        F.min("passes").alias("_least"), F.max("passes").alias("_most"), F.max(F.struct("passes", "_h")).alias("_last")
    ).select(F.col("source").alias("_s"), "_least", "_most", F.col("_last._h").alias("_cut"))
    table = cut_lineage(table)
    copies = F.when(F.col("_key") <= F.col("_cut"), F.col("_most")).otherwise(F.col("_least"))
    keyed = docs.select(F.struct("*").alias("_row"), "source", order_key(seed).alias("_key"))
    chosen = keyed.join(bounded_broadcast(table, table.count()), F.col("source").eqNullSafe(F.col("_s")))
    return chosen.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select("_row.*")
