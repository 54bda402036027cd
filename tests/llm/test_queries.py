"""Check queries that have a SQL definition against DuckDB, using the sample documents."""

import duckdb
import pytest

from tests.support import assert_same_rows
from tillbook.llm import queries
from tillbook.sql_definitions import load_sql_definition


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "repeated_passage_digests"]
)
def test_query_matches_sql_definition(spark, data_dir, name):
    sf_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(sf_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(sf_dir)), expected)
