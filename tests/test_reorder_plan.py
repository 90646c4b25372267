"""The reorder dataset leaves its pairs where their users are."""

import re

from basketry.plans.context import StudyData


def test_pairs_are_not_shuffled_by_product(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only what the code itself broadcasts
    try:
        plan = StudyData(spark, small_dir).reorder._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # The catalogue and both line tables come by order; everything after that by user.
    assert any("user_id" in keys for keys in shuffled)
    assert not any("product_id" in keys for keys in shuffled), shuffled
