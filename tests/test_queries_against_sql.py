"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from concilio.cli import discover_jobs
from concilio.sql import load_statements
from tests.helpers import assert_same_rows

SQL_STATEMENTS = load_statements()


@pytest.mark.parametrize("job", sorted(discover_jobs().keys() & SQL_STATEMENTS.keys()))
def test_query_matches_reference_sql(duck, results, job):
    actual = results[job].result()
    expected = duck.sql(SQL_STATEMENTS[job])
    assert actual.column_names == expected.columns
    assert_same_rows(actual, expected)
