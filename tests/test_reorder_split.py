"""Reorder rows are drawn from few columns, on history lines that are cleaned once."""

from basketry.operators import datasets as ds
from basketry.operators import features as fe
from basketry.operators import sampling as sp
from basketry.plans import evaluation as ev
from basketry.plans.context import StudyData
from basketry.session import shared_dir
from tests.frames import assert_same_rows

PAIR = ["user_id", "product_id"]


def test_split_is_drawn_on_lines_cleaned_once_and_equals_one_of_whole_rows(spark, small_dir):
    s = StudyData(spark, small_dir)
    found = s.reorder_split
    assert s.clean.columns == fe.LINE_COLUMNS
    assert all(shared_dir(spark) in path for path in s.clean.inputFiles())
    whole = sp.downsample_negatives(StudyData(spark, small_dir).reorder, ds.REORDER_LABEL, PAIR, 5, 42)
    expected = sp.stratified_split(whole, ds.REORDER_LABEL, PAIR, 0.2, 42)
    assert_same_rows(found.toPandas(), expected.toPandas())


def test_noise_does_not_clean_the_history_again(spark, small_dir):
    assert not any("order_products_prior" in path for path in ev.add_noise(spark, small_dir).inputFiles())
