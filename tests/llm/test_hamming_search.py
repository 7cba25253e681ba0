"""Test multi-index hashing against a brute-force Hamming distance search."""

from random import Random

import pytest

from cohortloom.errors import InputError
from cohortloom.llm import hamming_search
from cohortloom.llm.hamming_search import find_nearest_codes, sign_code
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import frame

SCHEMA = "id bigint, code binary"


def brute_force_top_k(corpus: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query_code in sorted(queries):
        query_bits = int.from_bytes(query_code)
        distances = (
            ((query_bits ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in corpus
        )
        ranked = enumerate(sorted(distances)[:k], start=1)
        neighbours += [
            (query_id, rank, code_id, distance) for rank, (distance, code_id) in ranked
        ]
    return neighbours


def generate_clustered_codes(
    rng: Random, n_codes: int, n_bytes: int, flip_counts: list[int]
) -> list[tuple]:
    centres = [rng.getrandbits(8 * n_bytes) for _ in range(3)]
    codes = []
    for i in range(n_codes):
        flipped_bits = rng.sample(range(8 * n_bytes), rng.choice(flip_counts))
        code = rng.choice(centres) ^ sum(1 << bit for bit in flipped_bits)
        codes.append((3 * i - 50, code.to_bytes(n_bytes)))
    return codes


@pytest.mark.parametrize(("n_bytes", "cell_codes"), [(3, 16), (10, 1 << 14)])
def test_top_k_is_exact_with_ties_duplicates_and_skewed_cells(
    spark, as_on_a_cluster, n_bytes, cell_codes
):
    corpus = generate_clustered_codes(
        Random(n_bytes), 600, n_bytes, [0, 0, 1, 2, 5, 12]
    )
    queries = [*corpus[::20], (9999, bytes(n_bytes))]
    edge_cases = [
        (None, corpus[0][1]),
        (7777, None),
        (7778, b""),
        corpus[0],
        (-50, b"\xff" * n_bytes),
    ]
    input_dfs = (frame(spark, rows + edge_cases, SCHEMA) for rows in (corpus, queries))
    assert collect_sorted_rows(
        find_nearest_codes(*input_dfs, 7, cell_codes)
    ) == brute_force_top_k(corpus, queries, 7)


def test_search_stops_at_radius_zero_for_close_neighbours(spark, monkeypatch):
    radii, original_route = [], hamming_search._route
    monkeypatch.setattr(
        hamming_search,
        "_route",
        lambda *args: radii.append(args[-1]) or original_route(*args),
    )
    corpus = generate_clustered_codes(Random(0), 300, 8, [1])
    neighbours_df = find_nearest_codes(
        frame(spark, corpus, SCHEMA), frame(spark, corpus[:9], SCHEMA)
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_top_k(
        corpus, corpus[:9], 10
    )
    assert max(radii) == 0


def test_small_corpus_is_fully_returned_even_at_max_distance(spark):
    corpus_df = frame(spark, [(1, b"\0"), (2, b"\xff")], SCHEMA)
    empty_df = frame(spark, [], SCHEMA)
    assert collect_sorted_rows(
        find_nearest_codes(corpus_df, corpus_df.where("id = 1"))
    ) == [(1, 1, 1, 0), (1, 2, 2, 8)]
    assert (
        find_nearest_codes(empty_df, corpus_df).isEmpty()
        and find_nearest_codes(corpus_df, empty_df).isEmpty()
    )
    with pytest.raises(InputError, match="from 1 to 2 bytes"):
        find_nearest_codes(corpus_df, frame(spark, [(1, b"ab")], SCHEMA))


def test_sign_code_sets_bit_for_each_positive_component(spark):
    vector = [1.0, -1.0, 0.0, None, float("nan"), float("inf"), -0.0, 1e-30, 2.0]
    vectors = spark.createDataFrame(
        [(vector,), (vector[1:],), (None,)], "v array<float>"
    )
    assert collect_sorted_rows(vectors.select(sign_code("v", 9))) == [
        (None,),
        (None,),
        (b"\x85\x80",),
    ]
