"""Test near-duplicate detection against an all-pairs comparison of shingle sets."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm import near_dedup, queries
from cohortloom.llm.minhash import ShingleSets, SimilarityConfig
from cohortloom.llm.near_dedup import find_near_duplicates
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    deduplicate_by_id,
    frame,
    read_input_rows,
    brute_force_near_duplicates,
    make_edge_case_rows,
    generate_words,
)


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.random()}"
    return words


def generate_edge_case_clusters(rng: Random, shingle_size: int) -> list[str]:
    """Generate a chain of edits, a cluster near the similarity threshold, and boundary pairs."""
    chain = [generate_words(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    base_words = generate_words(rng, 40 * shingle_size)
    cluster = [
        apply_random_edits(rng, base_words, rng.choice([2, 3, 3, 3, 4]))
        for _ in range(120)
    ]
    boundary_docs = []
    for pair_id, n_shared in enumerate([79, 80, 81] * 5):
        words = [f"e{pair_id}-{pos}" for pos in range(100 + shingle_size - 1)]
        boundary_docs += [words, words[: n_shared + shingle_size - 1]]
    texts = [
        " ".join(words) for words in chain + cluster + boundary_docs + cluster[:1] * 30
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("n_words", "block"), [(2, 8000), (5, near_dedup.BLOCK_SHINGLES)]
)
def test_components_match_brute_force_regardless_of_block_size(
    spark, as_on_a_cluster, n_words, block
):
    documents = make_edge_case_rows(
        *generate_edge_case_clusters(Random(n_words), n_words)
    )
    result_df = find_near_duplicates(
        frame(spark, documents), SimilarityConfig(n_words), block
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        deduplicate_by_id(documents), n_words
    )


def test_components_match_brute_force_on_supplied_documents(spark, given_folder):
    expected = brute_force_near_duplicates(
        deduplicate_by_id(read_input_rows(given_folder)), 2
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, given_folder)) == expected


def test_candidate_rows_scale_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = Random(0)
    row_counts = []
    original_confirmed_links = near_dedup._confirmed_links

    def confirmed_links_spy(*args):
        row_counts.append(args[-1].count())
        return original_confirmed_links(*args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    base_words = generate_words(rng, 200)
    near_duplicates = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, 1)))
        for doc_id in range(3000)
    ]
    result_df = find_near_duplicates(frame(spark, near_duplicates))
    assert collect_sorted_rows(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(row_counts) < 15 * len(near_duplicates)


def test_minhash_match_counts_follow_binomial_model():
    config = SimilarityConfig(shingle_words=1)
    n_pairs = 3000
    texts = [
        " ".join(f"{pair_id}-{w}" for w in range(n))
        for pair_id in range(n_pairs)
        for n in (50, 40, 20)
    ]
    signatures = ShingleSets.hashed(pa.array(texts), 1).signatures(config.n_hashes)
    base_indices = np.arange(n_pairs) * 3
    matches = (signatures[base_indices] == signatures[base_indices + 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * config.n_hashes, rel=0.005)
    assert matches.var() == pytest.approx(0.16 * config.n_hashes, rel=0.1)

    keys = config.band_keys(signatures)
    assert (keys[base_indices] == keys[base_indices + 1]).any(axis=1).all()
    assert len(config.survivors(signatures, base_indices, base_indices + 1)) == n_pairs
    assert len(config.survivors(signatures, base_indices, base_indices + 2)) == 0


@pytest.mark.parametrize("miss", [1e-2, 1e-6])
def test_pruning_thresholds_match_numerically_integrated_posterior(miss):
    config = SimilarityConfig(miss_probability=miss)
    grid = np.linspace(0, 1, 200_001)
    assert (1 - 0.8**config.band_hashes) ** config.n_bands <= miss

    def posterior_tail_probability(matches: int, n_hashes: int) -> float:
        density = grid**matches * (1 - grid) ** (n_hashes - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for step, min_matches in enumerate(config.least_matches, start=1):
        miss_budget = miss / len(config.least_matches)
        assert (
            posterior_tail_probability(min_matches - 1, 32 * step)
            < miss_budget
            <= posterior_tail_probability(min_matches, 32 * step)
        )
