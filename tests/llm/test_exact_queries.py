"""Tests that corpus queries fully expressible in SQL match their DuckDB references. Edge-case rows are synthetic."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.llm import expected_sql, queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_prose


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """A corpus with two copies of each edge-case text and a chain of near-duplicates with dissimilar endpoints."""
    chain = [generate_prose("chain", 200)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [*EDGE_CASE_TEXTS, *chain, *EDGE_CASE_TEXTS, chain[0].title()]
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    ids = range(len(texts), 0, -1)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    urls = [f"https://example.org/{n}" if n % 5 else None for n in ids]
    pq.write_table(
        pa.table({"page_id": ids, "url": urls, "html": texts}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["small_shop", "odd_corpus"])
@pytest.mark.parametrize(
    "query, statement, source",
    [
        pytest.param(
            queries.warc_round_trip,
            expected_sql.WARC_ROUND_TRIP,
            "pages",
            id="warc_round_trip",
        ),
        pytest.param(
            queries.jaccard_join,
            expected_sql.JACCARD_JOIN,
            "documents",
            id="jaccard_join",
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, query, statement, source, corpus):
    data_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect().register(
        source, pq.read_table(Path(data_dir, f"{source}.parquet"))
    )
    assert_same_rows(
        query(spark, data_dir).toArrow(), connection.sql(statement).to_arrow_table()
    )
