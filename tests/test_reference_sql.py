"""Each query with reference SQL returns the same rows as DuckDB over the same tables.

The SQL states what a query returns in plain relational terms; the Spark
queries compute it with partitioned aggregates, windows and joins.  Both run
over the odd tables (nulls, repeated rows and keys) and over sf0.01.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from ratelake.plans import queries
from ratelake.sql import reference_queries
from tests.compare import assert_same_rows

TABLES = ("rate_series", "fetch_requests", "fetch_responses", "bronze_observations", "bronze_records")
SQL = reference_queries()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, root, name):
    df = getattr(queries, name)(spark, root)
    got = df.collect()
    res = duck(root).execute(SQL[name])
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert_same_rows(df.columns, got, want_cols, want)
