"""Check that every entry point with a reference SQL query matches that query's result in DuckDB."""

import pytest

from tarmac.catalog import entry_points, find_sql_files
from tests.support import assert_same_rows, select

ENTRY_POINTS_WITH_SQL = [
    pytest.param(name, marks=pytest.mark.runs(name))
    for name in entry_points()
    if name in find_sql_files()
]


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_result_matches_reference_sql(name, result, folder, dataset):
    expected = select(folder, f"FROM {name}")
    assert expected or dataset == "empty"
    assert_same_rows(result, expected)
    assert {row._fields for row in result} == {row._fields for row in expected}
