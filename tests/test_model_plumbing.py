"""Partition sizing of model rows, the random Fourier map and the parallel random search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import kernels as kn
from basketry.session import model_rows


def test_model_rows_merge_partitions_by_row_count(spark):
    df = spark.range(1000).repartition(20).withColumn("v", F.col("id") * 2)
    one = model_rows(df)
    assert one.rdd.getNumPartitions() == 1
    ten = model_rows(df, rows_per_partition=100)
    assert ten.rdd.getNumPartitions() == 10
    assert sorted(r["v"] for r in ten.collect()) == [2 * i for i in range(1000)]


def test_model_rows_never_add_partitions(spark):
    df = spark.range(50).repartition(3)
    assert model_rows(df, rows_per_partition=1).rdd.getNumPartitions() == 3


def test_fourier_map_matches_numpy_and_the_kernel(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(40, 3))
    gamma = 0.3
    fmap = kn.FourierMap(3, gamma, n_components=4000, seed=1)
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "i int, features array<double>")
    got = np.array([r["z"] for r in df.select("i", fmap.features().alias("z")).orderBy("i").collect()])
    want = math.sqrt(2.0 / fmap.D) * np.cos(X @ fmap.W + fmap.b)
    assert np.allclose(got, want)
    # z(x).z(y) approximates the RBF kernel exp(-gamma |x - y|^2).
    K = np.exp(-gamma * ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    assert np.abs(got @ got.T - K).max() < 0.1
    coef = rng.normal(size=fmap.D)
    lin = [r["p"] for r in df.select("i", fmap.linear(coef, 0.5).alias("p")).orderBy("i").collect()]
    assert np.allclose(lin, want @ coef + 0.5)


def test_fourier_map_handles_empty_input(spark):
    fmap = kn.FourierMap(2, 1.0, n_components=8)
    empty = spark.createDataFrame([], "features array<double>")
    assert empty.select(fmap.features().alias("z"), fmap.linear(np.ones(8), 0.0).alias("p")).count() == 0
