"""Each report and job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from cadence import runs
from cadence.oracles import oracle_queries
from tests.compare import assert_same_rows

SQL = oracle_queries()


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, name)


def check(spark, base, name):
    result = getattr(runs, name)(spark, base)
    cursor = duck(base).execute(SQL[name])
    expected = cursor.fetchall()
    assert result.columns == [d[0] for d in cursor.description]
    assert_same_rows([tuple(r) for r in result.collect()], expected)
