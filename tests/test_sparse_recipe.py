"""One-hot categories of a recipe, as vectors and as arrays."""

from pyspark.ml.functions import vector_to_array

from basketry.operators import preprocess as pp


def test_categories_become_sparse_vectors_without_an_array_for_each_row(spark):
    kinds = "id int, x double, c string, d int"
    known = spark.createDataFrame([(1, 1.5, "a", 3), (2, None, "b", None), (3, 0.0, None, 4)], kinds)
    rows = known.unionByName(spark.createDataFrame([(4, 1.0, "unseen", 9), (5, None, None, None)], kinds))
    for numeric, categories in ((["x"], ["c", "d"]), ([], ["c"]), (["x"], [])):
        recipe = pp.Recipe.fit(known, numeric, categories, "sparse_b")
        got = recipe.transform(rows, ["id"])
        assert "array_repeat" not in got._jdf.queryExecution().analyzed().toString()
        whole = recipe.transform_array(rows, ["id"]).collect()
        assert {r.id: r.features for r in got.select("id", vector_to_array("features").alias("features")).collect()} == {
            r.id: r.features for r in whole
        }
        assert got.columns == ["id", "features"]
