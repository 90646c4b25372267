"""Models of a suite that are fitted at the same time."""

import threading

import pytest

from basketry.plans import modeling as ml


def test_models_run_side_by_side_and_failing_ones_are_left_out(spark):
    both = threading.Barrier(2, timeout=60)  # only passed when two models are at work together

    def rows_of(name):
        if name == "broken":
            raise ValueError("made up for the test")
        both.wait()
        return spark.range(3)

    rows, ok, failed = ml.side_by_side(["a", "broken", "b"], rows_of)
    assert (ok, failed) == (["a", "b"], ["broken"])
    assert {r["model"]: r["count"] for r in rows.groupBy("model").count().collect()} == {"a": 3, "b": 3}
    with pytest.raises(ValueError):
        ml.side_by_side(["broken"], rows_of)
