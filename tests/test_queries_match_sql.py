"""Check that each query with a reference SQL statement returns the same schema and rows as that statement."""

from importlib import import_module

import pytest

from rampwise.cli import QUERIES
from tests.support import assert_same_rows, connect_duckdb

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, dirty_extract, name):
    expected = connect_duckdb(dirty_extract).sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, dirty_extract), expected)
