"""Every job with SQL in rigsense/plans/sql gives the same rows as DuckDB running that SQL
over the same tables: on the smallest table set and on the one with nulls,
repeated rows and repeated keys."""

import os

import pytest

from rigsense.plans.catalog import JOBS
from rigsense.plans.sql import load_all
from tests.compare import compare, duckdb_result
from tests.conftest import data_dir

SQL = load_all()
CASES = sorted(name for name in SQL if name in JOBS)


def test_every_sql_names_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, table_set):
    root = os.path.join(data_dir(), table_set)
    df = JOBS[name](spark, root)
    msg = compare(df.collect(), df.columns, duckdb_result(SQL[name], root))
    assert msg is None, msg
