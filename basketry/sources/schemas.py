"""Declared schemas of the six raw inputs.  No column type is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

AISLES = T.StructType(
    [
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("aisle", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Input name -> declared schema.
INPUTS: dict[str, T.StructType] = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "user_orders": ORDER_HEADERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
}

# Columns a delivered file must carry: without an arrival stamp the latest row is unknown.
REQUIRED: dict[str, list[str]] = {name: [f.name for f in schema.fields] for name, schema in INPUTS.items()}

HEADER_COLUMNS = [f.name for f in ORDER_HEADERS.fields]
LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]
LINE_KEY = ["order_id", "product_id", "add_to_cart_order"]
