"""Test encoding, packing and the token store against the tokenizer library and naive references."""

import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from cohortloom.errors import InputError, NotPublishedError
from cohortloom.llm import perfect_hash, queries, token_store, tokens
from cohortloom.llm.documents import mix64
from cohortloom.llm.packing import (
    assemble_sequences,
    split_documents,
    place_pieces,
    plan_packing,
)
from cohortloom.llm.token_store import TokenStore, write_token_store
from cohortloom.llm.tokens import ID_TYPE, Encoder, broadcast_encoder
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    frame,
    read_input_rows,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    tokenizer_path,
)

WHITESPACE_CHARS = (
    " \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u200b"
)
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *"   ab1.'sà€😀", "'ll", "<|endoftext|>"]


def as_bytes(ids) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def encode_texts(encoder: Encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder_and_library():
    definition = Path(tokenizer_path()).read_text(encoding="utf-8")
    return Encoder(definition, end_id=2), Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_per_word_encoding_matches_reference_tokenizer(encoder_and_library, fragments):
    encoder, reference_tokenizer = encoder_and_library
    text = "".join(fragments)
    ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert encode_texts(encoder, [text, None, text]) == [ids, [2], ids]


def test_cache_overflow_preserves_token_ids(
    encoder_and_library, given_folder, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 1500)
    encoder = Encoder(encoder_and_library[0].definition, 2)
    texts = [text for _, text in read_input_rows(given_folder)]
    assert [
        encode_texts(encoder, [text])[0] for text in texts[:200]
    ] == encode_with_reference_tokenizer(texts[:200], 2)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"), end_id=0)
    assert not encoder.by_word
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == encode_with_reference_tokenizer(
        EDGE_CASE_TEXTS, 0, name
    )


def test_special_tokens_can_be_encoded_as_plain_text(encoder_and_library):
    encoder = Encoder(
        encoder_and_library[0].definition, end_id=0, specials_as_text=True
    )
    assert 50256 not in encode_texts(encoder, ["a <|endoftext|>"])[0]


def naive_packed_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence lengths, pairing large chunks and best-fitting the rest one by one."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    totals = []
    while large:
        totals.append(large.pop())
        if best_match := max(
            (size for size in large if size + totals[-1] <= capacity), default=0
        ):
            large.remove(best_match)
            totals[-1] += best_match
    for length in sorted(
        (size for size in lengths if 3 * size <= capacity), reverse=True
    ):
        if best_fit := max(
            (total for total in totals if total + length <= capacity), default=0
        ):
            totals.remove(best_fit)
        totals.append(best_fit + length)
    return sorted(totals)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_packing_plan_matches_naive_packing(lengths):
    sequences = {}
    for rule in plan_packing(Counter(lengths), 24):
        for rank in range(rule.count):
            sequence_idx, slot = divmod(rank, rule.per_sequence)
            chunk_lengths = sequences.setdefault(rule.first_sequence + sequence_idx, [])
            assert rule.offset + slot * rule.length == sum(chunk_lengths)
            chunk_lengths.append(rule.length)
    assert sorted(sequences) == list(range(len(sequences)))
    assert sorted(sum(sequences.values(), [])) == sorted(lengths)
    assert sorted(map(sum, sequences.values())) == naive_packed_lengths(lengths, 24)


def test_packing_plan_size_is_bounded_for_large_chunk_counts():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 1024).tolist(), start=1)
    )
    assert len(plan_packing(counts, 1024)) < 10_000


def expected_chunks(documents: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for (doc_id, _), ids in zip(
        documents,
        encode_with_reference_tokenizer((d[1] for d in documents), 2),
        strict=True,
    ):
        stops = list(range(len(ids), 0, -capacity))[::-1]
        for chunk_idx, (start, stop) in enumerate(zip([0, *stops], stops)):
            chunks.append(
                (doc_id, chunk_idx, start, stop - start, as_bytes(ids[start:stop]))
            )
    return sort_rows(chunks)


def test_packing_edge_case_documents_is_lossless(spark, as_on_a_cluster):
    documents = make_edge_case_rows()
    chunks_df = split_documents(
        frame(spark, documents), broadcast_encoder(spark, 2), capacity=700
    )
    placed_df = place_pieces(
        chunks_df.selectExpr("*", "1 AS rank", "2 AS offset"), capacity=700
    ).cache()
    assert collect_sorted_rows(placed_df.select(chunks_df.columns)) == expected_chunks(
        documents, 700
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(placed_df).collect()
    }
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 700 for row in sequences.values()
    )
    for chunk in placed_df.collect():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :][: len(chunk.ids)]
            == chunk.ids
        )
    placed_df.unpersist()


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(InputError, match="2 pieces"):
        place_pieces(chunks_df, capacity=8)


def test_input_documents_are_packed_contiguously(spark, given_folder):
    packed = queries.packed_sequences(spark, given_folder).collect()
    chunks = expected_chunks(read_input_rows(given_folder), 1024)
    assert sorted(row[:5] for row in packed) == [
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    ]
    sequence_lengths = []
    for _, rows in groupby(
        sorted(packed, key=lambda row: row[-2:]), lambda row: row[-2]
    ):
        offsets, lengths = zip(*((row.offset, row.length) for row in rows), strict=True)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        sequence_lengths.append(sum(lengths))
    assert sorted(sequence_lengths) == naive_packed_lengths(
        [chunk[3] for chunk in chunks], 1024
    )


@pytest.mark.parametrize("n_keys", [1, 2, 3, 5, 17, 1000, 200_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = mix64(np.arange(n_keys, dtype=np.uint64) + 5)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.assign_buckets(keys, n_keys)]
    assert np.array_equal(
        np.sort(perfect_hash.assign_slots(keys, pilots, n_keys)), np.arange(n_keys)
    )


def test_store_preserves_raw_ids_and_order_after_write_task_retries(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    original_chunks = token_store.chunks

    def fail_first_attempt(batches):
        yield from original_chunks(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    monkeypatch.setattr(token_store, "chunks", fail_first_attempt)
    texts = deduplicate_by_id(make_edge_case_rows())
    encoder = broadcast_encoder(spark, 0)
    expected = dict(
        zip(texts, encode_with_reference_tokenizer(texts.values(), 0), strict=True)
    )
    write_token_store(
        frame(spark, make_edge_case_rows()), str(tmp_path), encoder, 3, keys_per_part=2
    )
    raw = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("*.ids")))
    assert np.frombuffer(raw, "<u2").tolist() == sum(expected.values(), [])

    store = TokenStore.open(str(tmp_path))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1200))
    offsets = dict(zip(texts, accumulate(map(len, expected.values()), initial=0)))
    lookup_ids = [*list(texts)[::3], list(texts)[1]]
    fetched_df = store.fetch(
        frame(spark, list(zip([*lookup_ids, *lookup_ids, None, 999])), "doc_id bigint")
    )
    expected_rows = [
        (key, offsets[key], len(expected[key]), as_bytes(expected[key]))
        for key in lookup_ids
    ]
    assert collect_sorted_rows(fetched_df) == sorted(expected_rows)
    with pytest.raises(FileExistsError):
        write_token_store(frame(spark, []), str(tmp_path), encoder)


def test_shards_respect_document_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "DOCUMENTS_PER_SHARD", 10)
    documents_df = spark.range(200).selectExpr(
        "id * id AS doc_id", "string(id) AS text"
    )
    store = write_token_store(documents_df, str(tmp_path), broadcast_encoder(spark, 0))
    sizes = [shard.n_documents for shard in store.shards]
    assert sum(sizes) == 200 and max(sizes) <= 10
    assert (
        store.get(199 * 199).tolist() == encode_with_reference_tokenizer(["199"], 0)[0]
    )


def test_store_supports_ids_above_uint16_and_detects_truncation(spark, tmp_path):
    with pytest.raises(NotPublishedError):
        TokenStore.open(str(tmp_path))
    store = write_token_store(
        frame(spark, [(1, "")]), str(tmp_path), broadcast_encoder(spark, 70_000)
    )
    assert store.get(1).tolist() == [70_000]
    next(tmp_path.glob("*.ids")).write_bytes(b"\0")
    with pytest.raises(InputError, match="cut short"):
        store.get(1)


def test_input_documents_round_trip_through_store(spark, given_folder):
    texts = deduplicate_by_id(read_input_rows(given_folder))
    encoded = encode_with_reference_tokenizer(texts.values(), 0)
    entries = zip(texts, accumulate(map(len, encoded), initial=0), encoded)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, start, ids in entries
    ]
    assert (
        collect_sorted_rows(queries.stored_token_ids(spark, given_folder)) == expected
    )
