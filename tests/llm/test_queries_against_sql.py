"""Test corpus queries against their reference SQL, where a SQL equivalent exists."""

import pytest

from tests.support import assert_same_table, create_duckdb_views
from tradepanel.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["nearest_vectors", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    expected = create_duckdb_views(small_dir).sql(sql).to_arrow_table()
    assert_same_table(query(spark, small_dir).toArrow(), expected)
