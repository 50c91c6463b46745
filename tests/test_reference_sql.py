"""Every query that has a reference SQL statement returns exactly what DuckDB
returns for that statement, on the 0.01 scale tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import rows_of
from qualm.plans import queries
from qualm.plans.reference_sql import ORACLE_SQL

FOLDERS = ["sf0.01", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    rel = _duck(folder).sql(ORACLE_SQL[name])
    assert list(result.columns) == list(rel.columns)
    assert rows_of(result.collect()) == rows_of(rel.fetchall())


@pytest.mark.parametrize("name", ["nonstandard_values", "duplicate_groups"])
def test_ordered_queries_keep_the_reference_order(spark, folder, name):
    result = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    expected = [tuple(r) for r in _duck(folder).sql(ORACLE_SQL[name]).fetchall()]
    assert result == expected
