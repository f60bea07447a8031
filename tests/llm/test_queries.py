"""Tests for the predefined queries against their reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from kitchenclock.llm import queries, statements
from tests.builders import make_df
from tests.comparing import assert_same_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}

SQL_BY_QUERY = {
    queries.license_scan: statements.BASE_LICENSE_POSITIONS_SQL,
    queries.exact_copies: statements.EXACT_DUPLICATES_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, sample_dir).select(*expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    # The pipeline covers the operators that are not listed here.
    query_fns = [
        corpus_pipeline.run,
        queries.license_scan,
        queries.toxicity_scores,
        queries.page_texts,
    ]
    query_fns += [queries.token_files, queries.url_verdicts]
    with ThreadPoolExecutor(max_workers=3) as pool:
        assert not any(
            pool.map(
                lambda query_fn: query_fn(spark, str(tmp_path)).collect(), query_fns
            )
        )
