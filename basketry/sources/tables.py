"""Read the raw inputs with their declared schemas and land them as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import nan_to_null
from basketry.sources.schemas import INPUTS, REQUIRED


class MissingColumnError(ValueError):
    """A delivered table lacks a column the jobs need."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail fast when a delivered Parquet file lacks a required column.

    Only the file footer is read.
    """
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in REQUIRED[name] if c not in present]
    if missing:
        raise MissingColumnError(f"{name} at {path} lacks required columns {missing}")


def read_input(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """One raw input read with its declared schema.

    ``days_since_prior_order`` NaN becomes NULL; nothing else changes and no
    row is dropped.  Filters and projections applied later reach the scan.
    """
    path = table_path(data_dir, name)
    if check:
        check_columns(spark, path, name)
    df = spark.read.schema(INPUTS[name]).parquet(path)
    if "days_since_prior_order" in df.columns:
        df = df.withColumn("days_since_prior_order", nan_to_null("days_since_prior_order"))
    return df


class History:
    """The six inputs of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.data_dir, name)
        return self._cache[name]

    def without_rows(self) -> History:
        """The same tables, empty: enough to learn the columns and types of what follows from them."""
        empty = History(self.spark, self.data_dir)
        empty._cache = {name: self.spark.createDataFrame([], schema) for name, schema in INPUTS.items()}
        return empty

    @property
    def aisles(self) -> DataFrame:
        return self._get("aisles")

    @property
    def departments(self) -> DataFrame:
        return self._get("departments")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def orders(self) -> DataFrame:
        return self._get("user_orders")

    @property
    def prior(self) -> DataFrame:
        return self._get("order_products_prior")

    @property
    def train(self) -> DataFrame:
        return self._get("order_products_train")

    def table(self, name: str) -> DataFrame:
        return self._get(name)


LANDING_SUMMARY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("null_gaps", T.LongType()),
    ]
)


def land_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each input, typed and with NaN gaps as NULL, to ``out_dir/<name>.parquet``.

    Returns one row per landed table with its row and column counts read back
    from the written files, and the NULL gap count for the order headers.
    """
    rows = []
    for name in INPUTS:
        df = read_input(spark, data_dir, name)
        target = table_path(out_dir, name)
        df.write.mode("overwrite").parquet(target)
        landed = spark.read.parquet(target)
        if "days_since_prior_order" in landed.columns:
            stats = landed.agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("days_since_prior_order").isNull()).alias("g"),
            ).first()
            n, gaps = stats["n"], stats["g"]
        else:
            n, gaps = landed.count(), None
        rows.append((name, int(n), len(landed.columns), None if gaps is None else int(gaps)))
    return spark.createDataFrame(rows, LANDING_SUMMARY)
