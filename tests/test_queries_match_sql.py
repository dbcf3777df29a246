"""Tests that each query with a reference SQL file returns the same rows as DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stopwise.queries.catalog import get_named_queries, find_sql_files
from tests.comparison import assert_same_table, run_reference_sql

QUERIES_WITH_SQL = sorted(get_named_queries().keys() & find_sql_files().keys())


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries for the selected tests that use the requesting fixture in a thread pool."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def run_query(name: str):
        return get_named_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(request, spark, small_data):
    return run_selected_queries(request, spark, small_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_feeds(sample_results, small_data, name):
    assert_same_table(
        sample_results[name].result(), run_reference_sql(name, small_data)
    )
