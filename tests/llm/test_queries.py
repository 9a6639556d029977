"""Tests that queries expressible in SQL match their reference SQL and that all queries handle empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from reviewmart.llm import queries
from reviewmart.plain_sql import load_statement
from tests.comparing import assert_same_rows

TABLES = ("documents", "embeddings", "pages", "labels")
QUERIES_WITH_REFERENCE_SQL = [
    queries.nearest_embeddings,
    queries.near_duplicate_classes,
    queries.exact_duplicate_groups,
    queries.archived_pages,
]
QUERIES_WITHOUT_REFERENCE_SQL = [
    queries.toxicity_scores,
    queries.mixed_documents,
    queries.document_languages,
    queries.encoded_documents,
    queries.document_token_counts,
    queries.repeated_passages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql(spark, sample_data, query):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_data}/{table}.parquet'"
        )
    result_df = query(spark, sample_data)
    expected = connection.sql(load_statement(query.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL + QUERIES_WITHOUT_REFERENCE_SQL
)
def test_runs_on_empty_tables(spark, sample_data, tmp_path, query):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_data}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
