"""Header arrivals and user statistics through corrections, re-sends and stops."""

import datetime

import pytest

from basketry.session import run_dir
from basketry.sources.schemas import ORDER_HEADERS, ORDER_LINES
from basketry.streaming import history as st


def day(d):
    return datetime.datetime(2024, 1, d)


def header(order, user, d, number=1):
    return (order, user, "prior", number, 0, 9, None, day(d))


class Feeds:
    """Landing folders for rows made up by a test, and the streams that follow them."""

    def __init__(self, spark, name):
        self.spark, self.state = spark, st.HistoryState(run_dir(spark, name))
        self.headers, self.lines = (f"{self.state.root}/landing/{x}" for x in ("headers", "lines"))
        self.land()

    def land(self, headers=(), lines=()):
        for rows, schema, folder in ((headers, ORDER_HEADERS, self.headers), (lines, ORDER_LINES, self.lines)):
            self.spark.createDataFrame(list(rows), schema).write.mode("append").parquet(folder)

    def stats(self):
        st.ingest_user_stats(self.spark, self.headers, self.lines, self.state)
        return sorted(tuple(r) for r in st.stored_user_stats(self.spark, self.state).collect())


def test_statistics_follow_corrections_and_resends(spark):
    feeds = Feeds(spark, "moved_order_test")
    feeds.land([header(1, 1, 1), header(2, 1, 1, 2)], [(1, 5, 1, 0, day(1)), (2, 5, 1, 1, day(1)), (3, 5, 1, 1, day(1))])
    assert feeds.stats() == [(1, 2, 2, 1, 2)]
    feeds.land([header(1, 2, 2)], [(2, 5, 1, 1, day(3)), (2, 6, 2, None, day(3))])
    assert feeds.stats() == [(1, 1, 2, 1, 2), (2, 1, 1, 0, 1)]
    feeds.land([header(1, 1, 1), header(3, 2, 1, 7)])  # an old header again, and one that a line waited for
    assert feeds.stats() == [(1, 1, 2, 1, 2), (2, 2, 2, 1, 7)]


@pytest.mark.parametrize("written", [False, True])
def test_statistics_after_a_stop(spark, monkeypatch, written):
    feeds = Feeds(spark, "stopped_stats_test")
    feeds.land([header(1, 1, 1)], [(1, 5, 1, 0, day(1))])
    assert feeds.stats() == [(1, 1, 1, 0, 1)]
    append = st.append_totals

    def stop(*batch):
        if written:
            append(*batch)
        raise RuntimeError("stopped")

    feeds.land([header(1, 2, 2)], [(1, 6, 2, 1, day(2))])
    with monkeypatch.context() as m:
        m.setattr(st, "append_totals", stop)
        with pytest.raises(Exception, match="stopped"):
            feeds.stats()
    assert feeds.stats() == [(2, 1, 2, 1, 1)]


def test_lines_wait_for_headers_and_repeat_nothing(spark):
    feeds = Feeds(spark, "waiting_lines_test")
    feeds.land([header(1, 1, 1)], [(1, 5, 1, 0, day(1)), (2, 5, 1, 1, day(1))])

    def ingest():
        st.ingest_headers(spark, feeds.headers, feeds.state)
        st.ingest_lines(spark, feeds.lines, feeds.state)
        headed = sorted((r.order_id, r.product_id, r.user_id) for r in st.headed_lines(spark, feeds.state).collect())
        return headed, st.write_pending_report(spark, feeds.state).count()

    assert ingest() == ([(1, 5, 1)], 1)
    feeds.land([header(2, 3, 1), header(1, 4, 2)], [(1, 5, 1, 0, day(2))])
    assert ingest() == ingest() == ([(1, 5, 4), (2, 5, 3)], 0)


def test_waiting_lines_are_those_without_a_header(spark):
    feeds = Feeds(spark, "waiting_lines_test")  # orders and lines are made up for the test
    line = (1, 5, 1, 0, day(1))
    feeds.land([header(1, 1, 1), header(1, 2, 2)], [line, line, (2, 5, 1, 1, day(1)), (2, 5, 1, 1, day(1)), (None, 7, 1, 0, day(1))])
    st.ingest_headers(spark, feeds.headers, feeds.state)
    st.ingest_lines(spark, feeds.lines, feeds.state)
    waiting = st.pending_lines(spark, feeds.state).select("order_id", "product_id").collect()
    assert sorted(map(tuple, waiting), key=str) == [(2, 5), (None, 7)]
    headed = st.headed_lines(spark, feeds.state)
    assert [(r.order_id, r.user_id) for r in headed.collect()] == [(1, 2)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only what the code itself broadcasts
    try:
        plan = st.headed_lines(spark, feeds.state)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("- Exchange ") == 2  # lines and headers, once each
