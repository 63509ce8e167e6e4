"""The DuckDB cross-checks again on the small copy of the tables that holds
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from sql_compare import assert_same
from hirescope.sources.tables import TABLE_NAMES
from test_sql_oracles import CASES

# Jobs that copy the tables into a private store are covered at sf0.01.
SLOW = {"skill_trends_history_backfill", "stream_weekly_volume"}


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(odd_dir, name)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(set(CASES) - SLOW))
def test_odd_tables_match_sql(name, spark, odd_duck, odd_dir):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_duck, sql)
