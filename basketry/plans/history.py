"""Jobs that land, clean, denormalise and featurise the order history.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file per input, and returns a DataFrame.  Jobs that write tables put them in
a fresh folder under the shared ``spark.checkpoint.dir`` (or ``out_dir``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import datasets as ds
from basketry.operators import features as fe
from basketry.operators import history as hi
from basketry.operators import profile as pf
from basketry.operators import purchases as pu
from basketry.plans.context import StudyData
from basketry.session import cut_lineage, row_counts, run_dir
from basketry.sources.schemas import HEADER_COLUMNS
from basketry.sources.tables import land_inputs, read_input


def load_order_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the six inputs as typed Parquet tables and report what was landed."""
    return land_inputs(spark, data_dir, out_dir or run_dir(spark, "landed"))


def upsert_order_headers(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add the header feed to the arrivals in ``table_dir`` and return each order's current header.

    The latest arrival of an order counts, so adding rows again or in another order changes nothing.
    """
    table_dir = table_dir or run_dir(spark, "header_arrivals")
    read_input(spark, data_dir, "user_orders").select(*HEADER_COLUMNS).write.mode("append").parquet(table_dir)
    return hi.current_headers(spark.read.parquet(table_dir)).select(*HEADER_COLUMNS)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).catalog


def lines_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    lines = hi.tagged_lines(s.inputs.prior, s.inputs.train)
    return hi.lines_with_products(lines, s.catalog, s.sizes["products"])


def lines_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return hi.lines_with_orders(hi.tagged_lines(s.inputs.prior, s.inputs.train), s.headers)


def fill_missing_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both line tables with NULL gaps as 0 and report the NULL share before and after."""
    s = StudyData(spark, data_dir)
    joined = hi.lines_with_orders(hi.tagged_lines(s.inputs.prior, s.inputs.train), s.headers)
    out_dir = out_dir or run_dir(spark, "filled_lines")
    hi.fill_gaps(joined).write.mode("overwrite").partitionBy("source").parquet(out_dir)
    return hi.gap_fill_report(joined)


def clean_prior_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned and quarantined history lines and a gap-fill report; return the clean rows."""
    s = StudyData(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "clean_prior_lines")
    judged = hi.judged_lines(s.inputs.prior, s.headers, s.catalog, s.sizes["products"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    judged.filter(F.col("reason").isNull()).select(*hi.CLEAN_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/clean"
    )
    judged.filter(F.col("reason").isNotNull()).select(
        "order_id", "product_id", "add_to_cart_order", "reason"
    ).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    judged.agg(
        F.count(F.lit(1)).alias("rows"),
        (100.0 * F.avg(F.col("gap_missing").cast("double"))).alias("pct_null_before"),
        (100.0 * F.avg(F.col("days_since_prior_order").isNull().cast("double"))).alias("pct_null_after"),
    ).write.mode("overwrite").parquet(f"{out_dir}/gap_report")
    judged.unpersist()
    return spark.read.parquet(f"{out_dir}/clean")


def quarantine_invalid_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    s = StudyData(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "quarantine")
    hi.quarantined_lines(s.inputs.prior, s.headers).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def winsorize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return s.clipped.select(
        "order_id", "product_id", "raw_add_to_cart_order", *fe.CLIP_COLUMNS
    )


def validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return hi.validity_audit(s.inputs.prior, s.headers)


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return fe.outlier_report(s.clean, s.bounds)


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.basket_sizes(StudyData(spark, data_dir).clean)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).user_features


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).product_features


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).pair_features


def next_order_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).context.select(*fe.CONTEXT_COLUMNS)


def reorder_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).candidates.select(
        "user_id",
        "product_id",
        "user_prod_prior_purchase_count",
        "user_total_orders",
        "prod_orders",
        "aisle",
        "department",
        "order_dow",
        "order_hour_of_day",
    )


def build_reorder_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).reorder


def build_next_order_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyData(spark, data_dir).next_order


def reorder_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and NULL share of each reorder feature by decile of the user's history length."""
    s = StudyData(spark, data_dir)
    return pf.feature_drift(s.reorder, pf.length_deciles(s.user_features), ds.REORDER_LABEL)


FEATURE_TABLES = ["user_features", "product_features", "user_product_features"]


#: Written names of the feature tables.
FEATURE_TABLES = {
    "user_features": "user_features",
    "product_features": "product_features",
    "pair_features": "user_product_features",
}


def write_feature_tables(s: StudyData, out_dir: str) -> DataFrame:
    """Write the three feature tables (overwriting) and report them from the written files."""
    tables = {written: getattr(s, name) for name, written in FEATURE_TABLES.items()}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    written = {name: s.spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    return pf.table_shapes(written).select("table_name", "rows", "columns")


def build_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    s = StudyData(spark, data_dir)
    return write_feature_tables(s, out_dir or run_dir(spark, "feature_tables"))


EXPORTS = {
    "fe_user_features": "user_features",
    "fe_product_features": "product_features",
    "fe_user_product_features": "pair_features",
    "dataset_taskA_classification": "reorder",
    "dataset_taskB_regression": "next_order",
}


def export_study_datasets(s: StudyData, out_dir: str) -> DataFrame:
    """Write header CSV folders of the feature tables and datasets; read each back."""
    from basketry.sources.csv_io import read_csv_folder, write_csv_folder

    datasets = {name: getattr(s, attr) for name, attr in EXPORTS.items()}
    back = {}
    for name, df in datasets.items():
        write_csv_folder(df, f"{out_dir}/{name}")
        back[name] = read_csv_folder(s.spark, f"{out_dir}/{name}", df.schema)
    wanted, got = row_counts(datasets), row_counts(back)
    if got != wanted:
        raise RuntimeError(f"exported rows {got} differ from the datasets' rows {wanted}")
    report = [(name, got[name], len(df.columns)) for name, df in datasets.items()]
    return s.spark.createDataFrame(report, "dataset string, rows bigint, columns int")


def export_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    s = StudyData(spark, data_dir)
    stored = run_dir(spark, "exported_tables")
    for name in ("clean", *EXPORTS.values()):  # each is read several times
        s.store(name, stored)
    return export_study_datasets(s, out_dir or run_dir(spark, "exports"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    i = s.inputs
    prior_full = hi.lines_with_orders(
        hi.lines_with_products(
            i.prior.select("order_id", "product_id", "add_to_cart_order", "reordered"), s.catalog, s.sizes["products"]
        ),
        s.headers,
    )
    train_full = hi.lines_with_orders(
        hi.lines_with_products(
            i.train.select("order_id", "product_id", "add_to_cart_order", "reordered"), s.catalog, s.sizes["products"]
        ),
        s.headers,
    )
    return pf.table_shapes(
        {
            "aisles": i.aisles,
            "departments": i.departments,
            "products": i.products,
            "user_orders": i.orders,
            "order_products_prior": i.prior,
            "order_products_train": i.train,
            "products_full": s.catalog,
            "prior_full": prior_full,
            "train_full": train_full,
        }
    )


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.cardinality(StudyData(spark, data_dir).clean)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return pf.label_shares(s.inputs.prior, "reordered", "history").unionByName(
        pf.label_shares(s.reorder, ds.REORDER_LABEL, "reorder_dataset")
    )


def _lines_with_headers(s: StudyData) -> DataFrame:
    lines = hi.distinct_lines(s.inputs.prior).select("order_id", "product_id", "add_to_cart_order", "reordered")
    return hi.lines_with_orders(lines, s.headers)


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.seasonality(_lines_with_headers(StudyData(spark, data_dir)))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.activity_summary(_lines_with_headers(StudyData(spark, data_dir)))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    lines = hi.distinct_lines(s.inputs.prior).select("order_id", "product_id", "add_to_cart_order", "reordered")
    full = hi.lines_with_orders(hi.lines_with_products(lines, s.catalog, s.sizes["products"]), s.headers)
    return pf.missing_profile(full.select(*hi.CLEAN_COLUMNS))


def narrow_integers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report each integer column's narrow type and write the clean lines cast to them."""
    s = StudyData(spark, data_dir)
    ranges = pf.integer_ranges(s.clean)
    out_dir = out_dir or run_dir(spark, "narrowed_lines")
    pf.narrowed(s.clean, ranges).write.mode("overwrite").parquet(out_dir)
    return pf.narrow_report(spark, ranges)


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.density_histogram(StudyData(spark, data_dir).clean, fe.CLIP_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures before and after clipping, from one pass over the clean history."""
    counts = cut_lineage(pf.value_counts(StudyData(spark, data_dir).clean, fe.CLIP_COLUMNS))
    bounds = counts.groupBy("column_name").agg(F.percentile("value", list(fe.CLIP_QUANTILES), F.col("n")).alias("_clip"))
    clipped = F.greatest(F.least("value", F.col("_clip")[1]), F.col("_clip")[0])
    after = counts.join(bounds, "column_name").select(F.lit("after").alias("stage"), "column_name", clipped.alias("value"), "n")
    return pf.box_stats(counts.withColumn("stage", F.lit("before")).unionByName(after))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.correlation_matrix(StudyData(spark, data_dir).clipped, fe.CLIP_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_values(StudyData(spark, data_dir).clean, ["product_id"], ["aisle", "department"])


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_outlier_bounds(StudyData(spark, data_dir).clean, fe.CLIP_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_distinct_counts(
        _lines_with_headers(StudyData(spark, data_dir)), ["user_id", "product_id", "order_id"]
    )


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StudyData(spark, data_dir)
    return pf.late_line_audit(hi.distinct_lines(s.inputs.prior), s.headers)


def sort_limit(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most bought products by line count, ties by id, numbered from 1."""
    top = (
        StudyData(spark, data_dir)
        .product_features.select("product_id", "prod_orders", "prod_reorder_rate")
        .orderBy(F.desc("prod_orders"), F.asc("product_id"))
        .limit(k)
        .collect()
    )
    return spark.createDataFrame(
        [(i + 1, r["product_id"], r["prod_orders"], r["prod_reorder_rate"]) for i, r in enumerate(top)],
        "position int, product_id bigint, prod_orders bigint, prod_reorder_rate double",
    )


def repurchase_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days apart each customer buys each product, and when it is due again."""
    s = StudyData(spark, data_dir)
    return pu.repurchase_cycles(s.clean, s.headers)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, how often and how much more often than by chance."""
    return pu.bought_together(StudyData(spark, data_dir).clean)
