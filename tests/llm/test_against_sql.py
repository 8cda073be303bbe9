"""Check the corpus queries that can be expressed in plain SQL against DuckDB reference results."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from offblock.llm import queries, sql
from tests.support import assert_same

SQL_BY_QUERY = {
    queries.near_duplicates: sql.SIMILARITY_CLASSES,
    queries.trigram_scores: sql.TRIGRAM_SCORES,
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.hamming_neighbours: sql.NEAREST_SIGN_CODES,
    queries.warc_round_trip: sql.ARCHIVED_PAYLOADS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/sf0.01/{name}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same(query(spark, str(data_root / "sf0.01")), expected)
