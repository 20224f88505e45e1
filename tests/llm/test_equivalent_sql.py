"""Test that queries with a SQL equivalent return the same rows as DuckDB."""

import pytest

from quayhouse.llm import queries
from tests.support import assert_same_rows, run_equivalent_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_pages,
        queries.near_duplicate_documents,
        queries.best_inner_products,
    ],
)
def test_query_matches_equivalent_sql(spark, larger_dir, query):
    assert_same_rows(query(spark, larger_dir), run_equivalent_sql(larger_dir, query))
