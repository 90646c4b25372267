"""Each deterministic job equals its reference SQL run by DuckDB on the same inputs."""

import os

import duckdb
import pytest

from basketry.plans import evaluation as ev
from basketry.plans import history as hs
from basketry.plans.sql import INPUT_VIEWS, names, reference_sql
from tests.frames import assert_same_rows

JOBS = {
    **{n: getattr(hs, n) for n in dir(hs) if not n.startswith("_")},
    **{n: getattr(ev, n) for n in dir(ev) if not n.startswith("_")},
}


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in INPUT_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


# sf0.001 is a small slice of the tables; odd holds nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck(data_dir, reference_sql(name))
    assert_same_rows(got, want)
