"""Test corpus queries against reference SQL where it exists, and all queries on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortloom.llm import queries, queries_sql
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.repeats_removed, queries_sql.REPEATS_REMOVED),
        (queries.hamming_neighbours, queries_sql.HAMMING_NEIGHBOURS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, given_folder, query, sql):
    assert_same_table(query(spark, given_folder), run_sql(given_folder, sql))


def test_empty_tables_produce_empty_results(spark, given_folder, tmp_path):
    for name in ("documents", "pages", "embeddings"):
        schema = pq.read_schema(f"{given_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.page_main_text,
        queries.packed_sequences,
        queries.hamming_neighbours,
        queries.document_languages,
        queries.archived_pages,
        queries.repeats_removed,
        queries.exact_duplicates,
        queries.stored_token_ids,
        queries.near_duplicates,
        queries.mixture_sample,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
