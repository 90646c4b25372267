"""The two-dimensional projection that the decision surfaces are drawn on."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import datasets as ds
from basketry.plans import diagnostics as dg


def test_projection_onto_the_two_leading_directions(spark):
    rng = np.random.default_rng(5)  # the rows are made up for the test
    names = [c for c in ds.REORDER_COLUMNS if c not in ("user_id", "product_id", "aisle", "department")]
    rows = [(i, i % 7, *rng.normal(size=len(names)).tolist(), "abc"[i % 3], "xy"[i % 2], int(i % 4 == 0)) for i in range(80)]
    kinds = ", ".join(f"{c} double" for c in names)
    reorder = spark.createDataFrame(
        rows, f"user_id long, product_id long, {kinds}, aisle string, department string, {ds.REORDER_LABEL} int"
    )
    split = reorder.withColumn("split", F.when(F.col("user_id") < 60, "train").otherwise("validation"))
    got = dg.svd_projection(SimpleNamespace(spark=spark, reorder=reorder, reorder_split=split)).toPandas()
    assert sorted(got["user_id"]) == list(range(80))
    assert (got["x1"] ** 2).sum() >= (got["x2"] ** 2).sum() > 0
    assert (got["x1"] * got["x2"]).sum() == pytest.approx(0, abs=1e-8)
