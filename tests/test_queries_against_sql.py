"""Test that each query with reference SQL returns the same result as that SQL in DuckDB."""

from importlib import import_module

import pytest

from tests.comparing import assert_rows_equal, run_sql
from tickplay.queries.catalog import QUERIES

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(spark, data_dir, side_by_side):
    return side_by_side(lambda name: QUERIES[name](spark, str(data_dir)).toArrow())


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, SQL_BY_QUERY[name])
    actual = results[name].result()
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
