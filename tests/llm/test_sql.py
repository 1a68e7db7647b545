"""Tests for the exact corpus queries, validated against DuckDB."""

import pytest

from flightloom.llm import duckdb_sql, queries
from tests.helpers import assert_matches_sql

DUCKDB_SQL_OVERRIDES = {
    queries.similar_documents: duckdb_sql.SHINGLE_GROUPS_SQL,
    queries.documents_without_repeats: duckdb_sql.SUBSTRING_DEDUP_SQL,
}


@pytest.mark.parametrize("query", DUCKDB_SQL_OVERRIDES)
def test_query_matches_duckdb_on_sample_documents(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), DUCKDB_SQL_OVERRIDES[query], sample_dir
    )
