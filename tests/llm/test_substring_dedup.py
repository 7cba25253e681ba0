"""Test substring deduplication against a brute-force set of all word n-grams."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortloom.functions.runs import lengths_to_offsets
from cohortloom.llm import substring_dedup
from cohortloom.llm.documents import Words
from cohortloom.llm.parcels import pack_parcels, unpack_parcels
from cohortloom.llm.substring_dedup import (
    compute_group_boundaries,
    remove_repeats,
    repeated_spans,
)
from cohortloom.llm.suffix_trees import Leaves
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    deduplicate_by_id,
    frame,
    make_edge_case_rows,
    generate_words,
    split_words,
)


def brute_force_substring_dedup(texts: dict[int, str], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts.items():
        words = split_words(text)
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        duplicate_starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        seen.update(ngrams)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return results


def generate_overlapping_texts(rng: Random) -> list[str]:
    source_words = generate_words(rng, 400)
    shared_suffix = generate_words(rng, 60)
    texts = ["ha " * 12, "ha " * 13, "ha\n" * 50 + "end"]
    for i in range(150):
        start = rng.randrange(380)
        length = rng.choice([12, 13, 14, 30])
        parts = [
            generate_words(rng, i % 7),
            source_words[start : start + length],
            generate_words(rng, 20, 2),
        ]
        texts.append(" ".join(sum(parts, []) + shared_suffix * (i % 3 == 0)))
    return texts


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(13, 300), (2, 1 << 20), (20, 5000)]
)
def test_remove_repeats_matches_brute_force_regardless_of_group_size(
    spark, as_on_a_cluster, window, group_suffixes
):
    documents = make_edge_case_rows(*generate_overlapping_texts(Random(window)))
    deduplicated_df = remove_repeats(
        frame(spark, documents), window, " ", group_suffixes
    )
    assert collect_sorted_rows(deduplicated_df) == brute_force_substring_dedup(
        deduplicate_by_id(documents), window
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = [
        "a b c d e a b c",
        " x\ta b c d\n\ny  c d e",
        "a b c c d e",
        None,
        "A b c\n",
    ]
    documents = frame(spark, list(enumerate(texts)))
    assert collect_sorted_rows(repeated_spans(documents, window=3)) == [
        (1, [1, 6], [5, 9]),
        (2, [0], [6]),
    ]
    deduplicated_texts = [
        row[1] for row in collect_sorted_rows(remove_repeats(documents, window=3))
    ]
    assert deduplicated_texts == [texts[0], " x\ty  ", "", "", texts[4]]


def test_prefixes_grow_until_each_group_fits_size_limit_or_has_one_path(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_FIRST_PREFIX_WORDS", 1)
    texts = [" ".join(generate_words(Random(seed), 300, 4)) for seed in range(40)] + [
        "ha " * 500
    ]
    boundaries = compute_group_boundaries(
        frame(spark, list(enumerate(texts))), 13, group_suffixes=100
    )
    paths = Leaves.of(np.arange(len(texts)), Words.of(pa.array(texts)), 13).path
    group_ids = np.searchsorted(boundaries, paths, "right") - 1
    (oversized_group,) = np.flatnonzero(np.bincount(group_ids) > 100)
    assert len(set(paths[group_ids == oversized_group])) == 1


def test_leaves_with_same_path_but_different_words_are_not_merged():
    labels = np.array([1, 2] * 50, np.uint32)
    leaves = Leaves(
        np.zeros(100, np.uint64), labels, np.arange(100), np.zeros(100, np.int32)
    )
    assert sorted(leaves.prune()[0].doc_id) == [0, 1]


ROW_STRATEGY = st.tuples(*[st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)] * 3)
BATCHES_STRATEGY = st.lists(st.lists(ROW_STRATEGY, min_size=1, max_size=5), max_size=4)


@given(st.lists(BATCHES_STRATEGY, min_size=1, max_size=3), st.randoms())
def test_packed_batches_from_multiple_tasks_round_trip_in_any_order(
    batches_by_task, rng
):
    def pack_batches(batches: list[list[tuple]]) -> pa.Array:
        columns = np.array(sum(batches, []), np.int64).reshape(-1, 3).T
        return pack_parcels(lengths_to_offsets(list(map(len, batches))), *columns)

    all_batches = sum(batches_by_task, [])
    order = rng.sample(range(len(all_batches)), len(all_batches))
    shuffled = pa.concat_arrays(list(map(pack_batches, batches_by_task))).take(
        pa.array(order, pa.int64())
    )
    assert list(zip(*unpack_parcels(shuffled, 3))) == [
        row for i in order for row in all_batches[i]
    ]
