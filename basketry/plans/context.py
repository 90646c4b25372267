"""Shared, lazily built intermediate tables of one study over one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from basketry.operators import datasets as ds
from basketry.operators import features as fe
from basketry.operators import history as hi
from basketry.operators import sampling as sp
from basketry.session import model_rows, row_counts, stored
from basketry.sources.tables import History


class StudyData:
    """The cleaning, feature and dataset DataFrames of one data folder.

    Each attribute is built on first use and reused afterwards, so one job
    plans every table from the same lazily read inputs.  Only the clip bounds
    run a job when first asked for: they are six numbers.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs = History(spark, data_dir)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Row counts of the fixed dimension tables and the catalogue, in one job."""
        i = self.inputs
        return row_counts({"aisles": i.aisles, "departments": i.departments, "products": i.products})

    @cached_property
    def headers(self) -> DataFrame:
        return hi.current_headers(hi.by_order(self.inputs.orders, self.inputs.prior))

    @cached_property
    def catalog(self) -> DataFrame:
        i = self.inputs
        return hi.product_catalog(i.products, i.aisles, i.departments, self.sizes)

    @cached_property
    def clean(self) -> DataFrame:
        return hi.clean_lines(self.inputs.prior, self.headers, self.catalog, self.sizes["products"])

    @cached_property
    def bounds(self) -> dict:
        return fe.quantile_bounds(self.clean)

    @cached_property
    def clipped(self) -> DataFrame:
        return fe.winsorize(self.clean, self.bounds)

    @cached_property
    def lines_by_user(self) -> DataFrame:
        return fe.by_user(self.clipped)

    @cached_property
    def user_features(self) -> DataFrame:
        return fe.user_features(self.lines_by_user).select(*fe.USER_FEATURES)

    @cached_property
    def product_features(self) -> DataFrame:
        return fe.product_features(self.clipped).select(*fe.PRODUCT_FEATURES)

    @cached_property
    def pair_features(self) -> DataFrame:
        return fe.user_product_features(self.lines_by_user)

    @cached_property
    def train_lines(self) -> DataFrame:
        return hi.distinct_lines(self.inputs.train)

    @cached_property
    def context(self) -> DataFrame:
        return fe.next_order_context(self.train_lines, self.headers)

    @cached_property
    def labels(self) -> DataFrame:
        return fe.next_order_labels(self.train_lines, self.context)

    @cached_property
    def candidates(self) -> DataFrame:
        return ds.reorder_candidates(
            self.pair_features, self.user_features, self.product_features, self.catalog, self.context
        )

    @cached_property
    def reorder(self) -> DataFrame:
        return ds.reorder_dataset(self.candidates, self.labels)

    @cached_property
    def next_order(self) -> DataFrame:
        return ds.next_order_dataset(self.user_features, self.context)

    def use(self, name: str, path: str) -> DataFrame:
        """Read the table ``name`` from ``path``, where it was written, instead of building it again."""
        table = self.spark.read.parquet(path)
        self.__dict__[name] = table
        return table

    def store(self, name: str, folder: str) -> None:
        """Write the table ``name`` below ``folder`` and build what follows from the written rows."""
        getattr(self, name).write.mode("overwrite").parquet(f"{folder}/{name}")
        self.use(name, f"{folder}/{name}")

    # Model rows.  Samples and splits are materialised in the shared folder
    # (a reliable checkpoint): every model run reads them several times, and
    # the checkpoint also cuts the long lineage back to the raw inputs.

    def keep_lines(self) -> None:
        """Write the clean lines once, with what features need; bounds and features are made from these."""
        if "bounds" not in self.__dict__:
            self.clean = stored(self.clean.select(*fe.LINE_COLUMNS), rows_per_file=0)

    @cached_property
    def reorder_split(self) -> DataFrame:
        """Downsampled reorder rows (ratio 5, seed 42) with a stratified 80/20 ``split``.

        Rows are drawn by pair and label alone, and only those drawn get the features of their user.
        """
        self.keep_lines()
        pairs = ds.with_reorder_label(self.pair_features, self.labels).persist(StorageLevel.MEMORY_AND_DISK)
        rows = ds.with_products(pairs, self.product_features, self.catalog)
        down = sp.downsample_negatives(rows, ds.REORDER_LABEL, ["user_id", "product_id"], 5, 42)
        split = sp.stratified_split(down, ds.REORDER_LABEL, ["user_id", "product_id"], 0.2, 42)
        drawn = ds.with_users(split, self.user_features, self.context)
        out = model_rows(drawn.select(*ds.REORDER_COLUMNS, ds.REORDER_LABEL, "split"))
        pairs.unpersist()
        return out

    @cached_property
    def next_split(self) -> DataFrame:
        """Next-order rows with a random 80/20 ``split`` (seed 42)."""
        self.keep_lines()
        base = self.next_order.persist(StorageLevel.MEMORY_AND_DISK)
        out = model_rows(sp.random_split(base, ["user_id"], 0.2, 42))
        base.unpersist()
        return out

    @cached_property
    def next_holdout(self) -> DataFrame:
        """Next-order rows with ``split`` 'train' for the first 80% by user id, else 'holdout'."""
        self.keep_lines()
        base = self.next_order.persist(StorageLevel.MEMORY_AND_DISK)
        out = model_rows(sp.ordered_holdout(base, "user_id", 0.8))
        base.unpersist()
        return out
