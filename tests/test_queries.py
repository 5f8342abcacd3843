"""Test that each built-in query with a SQL equivalent returns the same rows as that SQL."""

from importlib.resources import files

import pytest

from kerf.plans import sql
from kerf.plans.catalog import QUERIES
from tests.support import assert_same_rows, run_queries, run_sql

QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
)


@pytest.fixture(scope="module")
def fleet_results(request, spark, fleet):
    return run_queries(request, QUERIES, spark, fleet)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_fleet):
    return run_queries(request, QUERIES, spark, empty_fleet)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(fleet, fleet_results, name):
    expected = run_sql(fleet, sql.statement(name))
    assert expected.num_rows > 0
    assert_same_rows(fleet_results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_empty_result(empty_results, name):
    assert empty_results[name].result().num_rows == 0
