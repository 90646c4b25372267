"""Streaming ingestion of order headers and history lines.

Both feeds are read with ``readStream`` from landing folders of Parquet files.  Arrivals are
only ever appended, through Spark's own file sink, which keeps each batch exactly once across
stops and restarts.  What is current follows from the arrivals when they are read:

* headers: the row with the latest ``ingested_at`` of each order;
* lines: exact re-sends count once, and a line joins the result as soon as its header is
  there; ``pending_lines`` lists those that still wait.

User statistics are kept by one stateful query over both feeds.  Its state holds, per order,
the latest header and the distinct lines, so a batch touches only the orders that it brings
news of and never reads stored history.  For years of orders, keep that state on disk:
``spark.sql.streaming.stateStore.providerClass`` names Spark's RocksDB store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import nan_to_null
from basketry.operators import history as hi
from basketry.session import bounded_broadcast, stored
from basketry.sources.schemas import HEADER_COLUMNS, LINE_KEY, ORDER_HEADERS, ORDER_LINES

STREAM_LINE_COLUMNS = [
    "order_id",
    "product_id",
    "add_to_cart_order",
    "reordered",
    "user_id",
    "eval_set",
    "order_number",
    "ingested_at",
]
#: Landed files that one batch takes at most.
FILES_PER_BATCH = 1000


class HistoryState:
    """Folders of the tables kept by the streams."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.headers = f"{self.root}/tables/header_arrivals"
        self.lines = f"{self.root}/tables/line_arrivals"
        self.order_totals = f"{self.root}/tables/order_totals"
        self.header_checkpoint = f"{self.root}/checkpoints/headers"
        self.line_checkpoint = f"{self.root}/checkpoints/lines"
        self.totals_checkpoint = f"{self.root}/checkpoints/order_totals"


def _landed(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _append(arrivals: DataFrame, table: str, checkpoint: str) -> None:
    """Append everything that has landed to ``table``; resumes from the checkpoint."""
    sink = arrivals.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    sink.trigger(availableNow=True).start().awaitTermination()


def ingest_headers(
    spark: SparkSession, landing: str, state: HistoryState, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Take in every header file that has landed since the last run."""
    rows = _landed(spark, landing, ORDER_HEADERS, files_per_batch)
    rows = rows.withColumn("days_since_prior_order", nan_to_null("days_since_prior_order"))
    _append(rows.select(*HEADER_COLUMNS), state.headers, state.header_checkpoint)


def ingest_lines(
    spark: SparkSession, landing: str, state: HistoryState, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Take in every line file that has landed since the last run."""
    _append(_landed(spark, landing, ORDER_LINES, files_per_batch), state.lines, state.line_checkpoint)


def current_header_table(spark: SparkSession, state: HistoryState) -> DataFrame:
    """One header per order, the latest that arrived."""
    return hi.current_headers(spark.read.schema(ORDER_HEADERS).parquet(state.headers)).select(*HEADER_COLUMNS)


def arrived_lines(spark: SparkSession, state: HistoryState) -> DataFrame:
    return spark.read.schema(ORDER_LINES).parquet(state.lines)


def headed_lines(spark: SparkSession, state: HistoryState) -> DataFrame:
    """Distinct lines joined to their current header (lines without one are held back).

    Lines are shuffled once, by order, both to find repeats and to meet their headers.
    """
    lines = arrived_lines(spark, state)
    arrived = spark.read.schema(ORDER_HEADERS).parquet(state.headers)
    hdr = hi.current_headers(hi.by_order(arrived, lines)).select("order_id", "user_id", "eval_set", "order_number")
    return hi.distinct_lines(lines).join(hdr, "order_id", "inner").select(*STREAM_LINE_COLUMNS)


def pending_lines(spark: SparkSession, state: HistoryState) -> DataFrame:
    """Distinct lines whose order header has not arrived yet.

    The orders without a header are looked up first.  They are few, so the other lines are
    left where they lie.
    """
    lines = arrived_lines(spark, state)
    headed = spark.read.schema(ORDER_HEADERS).parquet(state.headers).select("order_id")
    waiting = stored(lines.select("order_id").distinct().join(headed, "order_id", "left_anti").withColumnRenamed("order_id", "_waits"))
    of_waiting = F.col("order_id").eqNullSafe(F.col("_waits"))
    return lines.join(bounded_broadcast(waiting, waiting.count()), of_waiting, "left_semi").dropDuplicates(LINE_KEY)


def write_pending_report(spark: SparkSession, state: HistoryState) -> DataFrame:
    """Write the lines still waiting for their header as a report of its own."""
    path = f"{state.root}/reports/pending_lines-{uuid.uuid4().hex}"
    pending_lines(spark, state).write.parquet(path)
    return spark.read.parquet(path)


def order_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: its current user and number, and how many distinct lines and reorders it has."""
    header = F.struct("ingested_at", "user_id", "order_number")
    line = F.struct("product_id", "add_to_cart_order", (F.col("reordered") == 1).alias("again"))
    news = headers.select("order_id", header.alias("header")).unionByName(
        lines.select("order_id", line.alias("line")), allowMissingColumns=True
    )
    orders = news.groupBy("order_id").agg(F.max("header").alias("header"), F.collect_set("line").alias("lines"))
    return orders.select(
        "order_id",
        "header.user_id",
        "header.order_number",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("lines", lambda x: x["again"])).cast("long").alias("n_reordered"),
    )


def append_totals(state: HistoryState, batch: DataFrame, batch_id: int) -> None:
    """Append the orders that a batch changed.  A batch that runs again appends equal rows."""
    batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(state.order_totals)


def ingest_user_stats(
    spark: SparkSession,
    header_landing: str,
    line_landing: str,
    state: HistoryState,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Bring the totals of every order up to date with what has landed since the last run."""
    totals = order_totals(
        _landed(spark, header_landing, ORDER_HEADERS, files_per_batch),
        _landed(spark, line_landing, ORDER_LINES, files_per_batch),
    )
    sink = totals.writeStream.outputMode("update").option("checkpointLocation", state.totals_checkpoint)
    sink = sink.foreachBatch(lambda batch, batch_id: append_totals(state, batch, batch_id))
    sink.trigger(availableNow=True).start().awaitTermination()


def stored_user_stats(spark: SparkSession, state: HistoryState) -> DataFrame:
    """Per user with at least one headed line: orders, lines, reorders, last order number."""
    totals = spark.read.parquet(state.order_totals)
    fields = ["user_id", "order_number", "n_lines", "n_reordered"]
    latest = totals.groupBy("order_id").agg(*[F.max_by(c, "batch").alias(c) for c in fields])
    return (
        latest.filter("n_lines > 0 and user_id is not null")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_reordered").alias("n_reordered"),
            F.max("order_number").alias("last_order_number"),
        )
    )
