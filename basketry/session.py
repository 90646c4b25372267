"""Session helpers: the shared working folder and small driver-side checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when a count proves it is at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows per partition of materialised model rows.  Iterative MLlib fits run one
# Spark job per solver step or tree level over these rows, so their partition
# count follows the row count, not the width of the shuffle that made them.
MODEL_ROWS_PER_PARTITION = 250_000
# The cluster's cores share model rows as soon as each of them gets this many.
LEAST_ROWS_PER_CORE = 20_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or final tables put them under this folder so
    that every executor sees them and a lost executor does not lose them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared folder.

    With ``run_id`` the folder is stable, so a restarted job finds its earlier work.
    """
    return f"{shared_dir(spark)}/basketry/{name}/{run_id or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/basketry/_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, rows_per_file: int = LEAST_ROWS_PER_CORE) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, to be read as often as needed.

    Unlike a checkpoint this computes the rows a single time, packs them by column, and later
    reads skip unused columns.  A file has at most ``rows_per_file`` rows; 0 lets each task write one.
    """
    path = run_dir(df.sparkSession, "_stored")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Tasks that share ``n_rows``: one per ``rows_per_task`` rows, or one per core where each gets enough."""
    return max(1, -(-n_rows // rows_per_task), min(spark.sparkContext.defaultParallelism, n_rows // LEAST_ROWS_PER_CORE))


def model_rows(df: DataFrame, rows_per_partition: int = MODEL_ROWS_PER_PARTITION) -> DataFrame:
    """Materialise model rows like ``stored`` and size their partitions by row count.

    There are never more partitions than files written: a few hundred rows spread over
    dozens of partitions would make every boosting level or L-BFGS step pay
    for dozens of tasks, while large inputs keep one partition per
    ``rows_per_partition`` rows, or one per core, and so scale with the cluster.
    """
    out = stored(df)
    n = out.count()
    want = tasks_for(df.sparkSession, n, rows_per_partition)
    want, found = min(want, len(out.inputFiles()) or 1), out.rdd.getNumPartitions()
    if found < want and n <= MODEL_ROWS_PER_PARTITION:  # small files are read together; few rows are soon dealt again
        return cut_lineage(out.repartition(want))
    return out.coalesce(want) if want < found else out


def bounded_broadcast(df: DataFrame, n_rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its known row count ``n_rows`` is at most ``max_rows``.

    Beyond the bound the DataFrame is returned unchanged and Spark plans a
    shuffle join (or AQE broadcasts it at run time if it proves small).
    """
    return F.broadcast(df) if n_rows <= max_rows else df


def row_counts(named: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in a single Spark job."""
    parts = [df.select(F.lit(name).alias("t")) for name, df in named.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["t"]: int(r["n"]) for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: got.get(name, 0) for name in named}
