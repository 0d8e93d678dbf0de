"""Every job that has a DuckDB statement must return the same rows at sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows, duck
from touchline.plans import JOBS, duckdb_sql_all

CASES = sorted(duckdb_sql_all().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, sql):
    assert_same_rows(JOBS[name](spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(JOBS[name](spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.skipif(not os.environ.get("TOUCHLINE_TEST_LARGE"), reason="set TOUCHLINE_TEST_LARGE=1 to compare at sf0.1")
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql_at_sf01(spark, name, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same_rows(JOBS[name](spark, data_dir), duck(data_dir), sql)
