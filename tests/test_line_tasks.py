"""History lines are dealt out by their number, so that a longer history means more tasks, not larger ones."""

import datetime
import re

from basketry.operators import history as hi
from basketry.plans import history as plans
from basketry.sources.schemas import ORDER_LINES


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(hi, "LINES_PER_TASK", 100)
    at = datetime.datetime(2024, 1, 1)
    for n in (100, 1_000):
        lines = spark.createDataFrame([(i % 50, i, 1, 0, at) for i in range(n)] * 2, ORDER_LINES)
        got = hi.distinct_lines(lines)
        assert got.count() == n
        assert got.rdd.getNumPartitions() == 2 * n // 100


def order_partitions(query, spark, folder) -> list[str]:
    """Number of partitions of each exchange by order in the plan of ``query``."""
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(order_id#\d+L?, (\d+)\)", plan)


def test_repurchase_cycles_keep_tasks_small(spark, small_dir, monkeypatch):
    monkeypatch.setattr(hi, "LINES_PER_TASK", 300)
    assert max(map(int, order_partitions(plans.repurchase_cycles, spark, small_dir))) > 20


def test_approx_distinct_counts_joins_headers_without_another_exchange(spark, small_dir, monkeypatch):
    monkeypatch.setattr(hi, "LINES_PER_TASK", 300)
    found = order_partitions(plans.approx_distinct_counts, spark, small_dir)
    assert len(found) == 2 and len(set(found)) == 1 and int(found[0]) > 20


def test_seasonality_joins_headers_without_another_exchange(spark, small_dir, monkeypatch):
    monkeypatch.setattr(hi, "LINES_PER_TASK", 300)
    found = order_partitions(plans.seasonality, spark, small_dir)
    assert len(found) == 2 and len(set(found)) == 1 and int(found[0]) > 20
