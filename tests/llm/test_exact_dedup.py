"""Test the extendible hash index against a dictionary-based reference implementation."""

from collections import Counter, defaultdict

import pytest

from cohortloom.errors import InputError
from cohortloom.llm.exact_dedup import drop_exact_duplicates, index_documents
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    deduplicate_by_id,
    frame,
    lowercase_ascii,
    make_edge_case_rows,
)

DOCUMENTS = make_edge_case_rows(
    *(f"Text {i % 150}" for i in range(200)), *["hot", "HOT"] * 60
)


def verdicts(documents: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in deduplicate_by_id(documents).items():
        groups[lowercase_ascii(text)].append(doc_id)
    return sorted(
        (member_id, max(ids), len(ids), member_id == max(ids))
        for ids in groups.values()
        for member_id in ids
    )


def test_resolves_hash_collisions_by_chaining(spark, tmp_path, as_on_a_cluster):
    index = index_documents(
        frame(spark, DOCUMENTS), str(tmp_path), bucket_keys=1, key_bits=3
    )
    assert collect_sorted_rows(index.verdicts.drop("text_sha256")) == verdicts(
        DOCUMENTS
    )
    chain_lengths = Counter(
        key for (key,) in collect_sorted_rows(index.entries.select("key"))
    )
    expected_links = [
        (key, link) for key in range(8) for link in range(chain_lengths[key])
    ]
    assert collect_sorted_rows(index.entries.select("key", "link")) == expected_links
    assert collect_sorted_rows(index.directory) == [
        (slot, 3, slot) for slot in range(8)
    ]


def test_incremental_batch_splits_buckets_and_matches_indexed_texts(spark, tmp_path):
    texts = list(deduplicate_by_id(DOCUMENTS).items())
    initial_df = frame(spark, texts[::5])
    new_df = frame(spark, [t for t in texts if t not in texts[::5]])
    initial_index = index_documents(initial_df, f"{tmp_path}/1", bucket_keys=10)
    updated_index = index_documents(
        new_df, f"{tmp_path}/2", earlier=(initial_index, initial_df), bucket_keys=10
    )

    expected = verdicts(texts)
    assert set(new_df.select("doc_id").collect()) <= set(
        updated_index.verdicts.select("doc_id").collect()
    )
    assert set(collect_sorted_rows(updated_index.verdicts.drop("text_sha256"))) <= set(
        expected
    )
    expected_entries = [
        (keep_id, size) for _, keep_id, size, is_kept in expected if is_kept
    ]
    assert (
        collect_sorted_rows(updated_index.entries.select("keep_id", "group_size"))
        == expected_entries
    )

    directory = collect_sorted_rows(updated_index.directory)
    global_depth = max(local_depth for _, local_depth, _ in directory)
    assert initial_index.directory.count() < len(directory) == 2**global_depth
    assert all(
        slot >> global_depth - local_depth == prefix
        for slot, local_depth, prefix in directory
    )
    entries = collect_sorted_rows(
        updated_index.entries.select("key", "depth", "prefix")
    )
    assert all(
        directory[key >> 60 - global_depth][1:] == tuple(bucket)
        for key, *bucket in entries
    )
    assert max(Counter(entry[1:] for entry in entries).values()) <= 10

    with pytest.raises(InputError, match="earlier documents"):
        index_documents(
            new_df, f"{tmp_path}/3", earlier=(initial_index, initial_df.limit(0))
        )


def test_small_batches_write_only_affected_buckets(spark, tmp_path):
    indexed_rows = [(doc_id, f"Text {doc_id}") for doc_id in range(300)]
    index = index_documents(frame(spark, indexed_rows), f"{tmp_path}/0", bucket_keys=10)
    batches = [
        [(1000, "TEXT 7"), (1001, "new")],
        [],
        [(1002, "text 7"), (-1, "text 8")],
    ]
    for batch_id, batch in enumerate(batches, start=1):
        previous = index, frame(spark, indexed_rows)
        index = index_documents(
            frame(spark, batch), f"{tmp_path}/{batch_id}", previous, bucket_keys=10
        )
        assert spark.read.parquet(f"{index.folder}/entries").count() <= 11 * len(batch)
        indexed_rows = indexed_rows + batch
    expected_entries = [
        (keep_id, size)
        for _, keep_id, size, is_kept in verdicts(indexed_rows)
        if is_kept
    ]
    assert (
        collect_sorted_rows(index.entries.select("keep_id", "group_size"))
        == expected_entries
    )
    expected_changes = [
        (-1, 8, 2, False),
        (8, 8, 2, True),
        (1000, 1002, 3, False),
        (1002, 1002, 3, True),
    ]
    assert collect_sorted_rows(index.verdicts.drop("text_sha256")) == expected_changes


def test_drop_exact_duplicates_keeps_one_row_per_text_with_all_columns(spark):
    documents = frame(spark, DOCUMENTS).selectExpr("1 AS `a.b`", "*")
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (doc_id,) for doc_id, *_, is_kept in verdicts(DOCUMENTS) if is_kept
    ]
