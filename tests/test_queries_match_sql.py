"""Tests that every query with a SQL equivalent returns the same rows as that SQL, on sample and edge-case data."""

import importlib

import pytest

from barloom.queries.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_root, odd_dir, name, tables):
    data_dir = odd_dir if tables == "odd" else f"{data_root}/sf0.01"
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
