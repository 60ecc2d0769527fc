"""Every query that has a SQL statement returns the same rows as DuckDB running it."""

import decimal
import os

import duckdb
import pytest

from tackroom.plans import queries
from tackroom.plans.sql import query_statements

TABLES = (
    "products", "order_headers", "order_items", "inventory_snapshots", "category_list", "fee_statements", "supplier_lead_times",
)
SQL = query_statements()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is not present")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(SQL[name]).fetchall()
    got = getattr(queries, name)(spark, folder).collect()
    assert _rows(got) == _rows(expected)
