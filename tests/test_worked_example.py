"""From raw tables to both labelled datasets on a few orders, worked out by hand."""

import datetime

import pytest

from basketry.plans import history as hs
from basketry.session import run_dir
from basketry.sources.schemas import INPUTS

# Made up for the test.  Three history lines are invalid: a cart position of 0, an hour of 24
# and an order without a header.  Salt names an aisle that doesn't exist.
TABLES = {
    "aisles": [(1, "fruit"), (2, "dairy")],
    "departments": [(1, "produce"), (2, "chilled")],
    "products": [(10, "apple", 1, 1), (20, "milk", 2, 2), (30, "salt", 9, 1), (40, "pear", 1, 1)],
    "user_orders": [
        (101, 1, "prior", 1, 0, 8, None),
        (102, 1, "prior", 2, 3, 9, 10.0),
        (103, 1, "prior", 3, 0, 23, 4.0),
        (104, 1, "train", 4, 0, 10, 7.0),
        (201, 2, "prior", 1, 2, 0, None),
        (202, 2, "prior", 2, 1, 14, 6.0),
        (203, 2, "test", 3, 4, 15, 3.0),
        (301, 3, "prior", 1, 5, 24, None),
        (302, 3, "train", 2, 0, 11, 2.0),
    ],
    "order_products_prior": [
        (101, 10, 1, 0),
        (101, 20, 2, 0),
        (102, 10, 1, 1),
        (102, 20, 2, 1),
        (102, 30, 3, 0),
        (103, 10, 1, 1),
        (201, 20, 1, 0),
        (202, 20, 1, 1),
        (202, 10, 0, 0),
        (301, 10, 1, 0),
        (999, 10, 1, 0),
    ],
    "order_products_train": [(104, 10, 1, 1), (104, 40, 2, 0), (302, 10, 1, 1)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path, arrived = run_dir(spark, "worked_example_test"), datetime.datetime(2024, 1, 1)
    for name, rows in TABLES.items():
        schema = INPUTS[name]
        stamped = [r + (arrived,) if len(r) < len(schema) else r for r in rows]
        spark.createDataFrame(stamped, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def table(df, *columns):
    rows = df.select(*columns).collect()
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=lambda r: r[:2])


def test_catalogue_and_cleaning(spark, folder):
    names = table(hs.product_catalog(spark, folder), "product_id", "aisle", "department")
    assert names == [(10, "fruit", "produce"), (20, "dairy", "chilled"), (30, None, "produce"), (40, "fruit", "produce")]
    clean = table(hs.clean_prior_lines(spark, folder), "order_id", "product_id", "days_since_prior_order")
    gaps = {101: 0, 102: 10, 103: 4, 201: 0, 202: 6}
    kept = [(101, 10), (101, 20), (102, 10), (102, 20), (102, 30), (103, 10), (201, 20), (202, 20)]
    assert clean == sorted([(o, p, float(gaps[o])) for o, p in kept])
    assert table(hs.quarantine_invalid_lines(spark, folder), "order_id", "product_id") == [(202, 10), (301, 10), (999, 10)]


def test_clipped_columns(spark, folder):
    clipped = hs.winsorize_history(spark, folder)
    cut = table(clipped.filter("raw_add_to_cart_order = 3 or order_id = 103"), "order_id", "add_to_cart_order", "order_number")
    assert cut == [(102, 2.93, 2.0), (103, 1.0, 2.93)]


def test_features(spark, folder):
    users = ["user_total_orders", "user_avg_basket_size", "user_reorder_ratio", "user_mean_days_between_orders", "user_last_order_recency"]
    assert table(hs.user_features(spark, folder), "user_id", *users) == [(1, 3, 2, 0.5, 5.666667, 4), (2, 2, 1, 0.5, 3, 6)]
    products = ["prod_orders", "prod_reorder_rate", "prod_avg_add_to_cart_order", "prod_avg_order_number_when_bought"]
    assert table(hs.product_features(spark, folder), "product_id", *products) == [
        (10, 3, 0.666667, 1, 1.976667),
        (20, 4, 0.5, 1.5, 1.5),
        (30, 1, 0, 2.93, 2),
    ]


def test_labelled_datasets(spark, folder):
    """A first purchase in the next order is no candidate; a customer without one has label 0."""
    pair = ["user_prod_prior_purchase_count", "user_prod_avg_reorder_prob", "user_prod_days_since_last_purchase_orders"]
    rows = hs.build_reorder_dataset(spark, folder)
    assert table(rows, "user_id", "product_id", *pair, "aisle", "order_dow", "order_hour_of_day", "y_reordered_next") == [
        (1, 10, 3, 0.666667, 0, "fruit", 0, 10, 1),
        (1, 20, 2, 0.5, 0.93, "dairy", 0, 10, 0),
        (1, 30, 1, 0, 0.93, None, 0, 10, 0),
        (2, 20, 2, 0.5, 0, "dairy", None, None, 0),
    ]
    following = hs.build_next_order_dataset(spark, folder)
    assert table(following, "user_id", "order_dow", "order_hour_of_day", "target_days_to_next_order") == [(1, 0, 10, 7)]
