"""Tests that each query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from quayhouse.registry import all_queries, equivalent_sql
from tests.support import assert_same_rows, running_ahead, run_equivalent_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    def compare(name, data):
        query = QUERIES_WITH_SQL[name]
        data_dir = {"sample": sample_dir, "awkward": awkward_dir}[data]
        assert_same_rows(query(spark, data_dir), run_equivalent_sql(data_dir, query))

    with running_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, comparisons, name, data):
    comparisons[request.node.nodeid].result()
