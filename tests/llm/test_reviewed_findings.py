"""Scores of found values learn from reviews and from nothing else."""

import datetime

import pytest
from pyspark.sql import functions as F

from basketry.llm import reviewed_findings as rf

FOUND = "finding_id long, file_path string, line_text string, found_value string"
REVIEWS = "finding_id long, is_secret int, reviewed_at timestamp_ntz"
DAY = datetime.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def found(spark):
    # Made up for the test: invented values, secret where a password's name stands before them.
    rows = [(i, "src/a.py", f"{'password' if i % 2 else 'etag'} = 'v{i // 4}x{i * 7919}'", f"v{i // 4}x{i * 7919}") for i in range(200)]
    rows += [(500, None, None, None), (501, None, "no value here", "elsewhere"), (502, "src/a.py", "password = 'twice'", "twice"), (503, "b", "twice", "twice")]
    return spark.createDataFrame(rows, FOUND)


def scores(found, reviews):
    return {r.finding_id: (r.label, r.score) for r in rf.score_findings(found, reviews).collect()}


def test_scores_follow_the_reviews(spark, found):
    reviews = [(i, i % 2, DAY) for i in range(0, 150)] + [(502, 1, DAY), (9999, 0, DAY)]
    got = scores(found.withColumn("label", F.lit("clash")), spark.createDataFrame(reviews, REVIEWS))
    assert len(got) == found.count() and got[151][0] is None and all(0 <= s <= 1 for _, s in got.values())
    assert min(got[i][1] for i in range(151, 200, 2)) > max(got[i][1] for i in range(150, 200, 2))
    flipped = scores(found, spark.createDataFrame([(i, 1 - x, t) for i, x, t in reviews], REVIEWS))
    assert max(flipped[i][1] for i in range(151, 200, 2)) < min(flipped[i][1] for i in range(150, 200, 2))
    # Neither a finding's own review nor one of the same value moves its score.
    other = scores(found, spark.createDataFrame([(i, 0 if i == 502 else x, t) for i, x, t in reviews], REVIEWS))
    assert other[502][1] == pytest.approx(got[502][1]) and other[503][1] == pytest.approx(got[503][1])


def test_the_latest_verdict_counts(spark):
    later = DAY + datetime.timedelta(days=1)
    rows = [(1, 1, DAY), (1, 0, later), (1, 0, later), (2, 1, DAY), (2, None, later), (3, 7, DAY), (None, 1, DAY)]
    got = {r.finding_id: r.label for r in rf.latest_labels(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert got == {1: 0, 2: None, 3: None}


def test_without_reviews_there_is_no_score(spark, found):
    assert set(scores(found, spark.createDataFrame([], REVIEWS)).values()) == {(None, None)}
    assert scores(found.limit(0), spark.createDataFrame([(1, 1, DAY)], REVIEWS)) == {}
