"""Test raking against a reference loop over a contingency table, and check the resulting sample."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloom.errors import SettingsError
from cohortloom.llm import mixing, queries
from cohortloom.llm.mixing import Mixture, calibrate, sample_mixture, topic_by_rules
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.llm.corpora import deduplicate_by_id, frame, make_edge_case_rows, split_words

SHARES = {
    "source": {"a": 2, "b": 1, "c": 1},
    "lang": {"x": 0.5, "y": 0.5},
    "topic": {"p": 0.7, "q": 0.3},
}
SCHEMA = (
    "doc_id bigint, source string, lang string, topic string, size bigint, text string"
)


def expected_tokens(calibrated, column: str):
    return (
        (calibrated.n_tokens * calibrated.probability)
        .groupby(calibrated[column].fillna("null"))
        .sum()
    )


def test_probabilities_and_sampling_rates_match_reference_raking(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 5)
    sizes = np.random.default_rng(0).integers(20, 60, (3, 2, 2))
    fitted = sizes * 0.3
    for _ in range(100):
        for axis, shares in enumerate(SHARES.values()):
            other_axes = tuple({0, 1, 2} - {axis})
            target_tokens = (
                np.array(list(shares.values()))
                / sum(shares.values())
                * 0.3
                * sizes.sum()
            )
            fitted = fitted * np.expand_dims(
                target_tokens / fitted.sum(axis=other_axes), other_axes
            )

    cells = [
        (*cell, size)
        for cell, size in zip(product(*SHARES.values()), sizes.ravel().tolist())
    ]
    documents = frame(
        spark,
        [(doc_id, *cell, None) for doc_id, cell in enumerate(cells * 2000)],
        SCHEMA,
    )
    calibrated = calibrate(
        documents, Mixture(SHARES, fraction=0.3), F.col("size")
    ).toPandas()
    by_cell = calibrated.groupby(list(SHARES))
    np.testing.assert_allclose(
        by_cell.probability.first(), (fitted / sizes).ravel(), rtol=1e-4
    )
    np.testing.assert_allclose(
        by_cell.selected.mean(), (fitted / sizes).ravel(), atol=0.04
    )


def test_distributed_raking_matches_single_task_without_using_window(
    spark, monkeypatch
):
    cells = spark.range(3000).selectExpr(
        "struct(string(id DIV 2) AS source, IF(id % 2 = 0, NULL, string(id % 7)) AS lang) AS cell",
        "id % 11 AS tokens",
    )
    mixture = Mixture({"source": 0.5, "lang": 0.7}, max_sweeps=2)
    single_task_result = (
        mixing.rake(cells, mixture).selectExpr("cell.*", "probability").toArrow()
    )
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 500)
    monkeypatch.delattr(mixing, "Window")
    assert_same_table(
        mixing.rake(cells, mixture).selectExpr("cell.*", "probability"),
        single_task_result,
    )


def test_redistributes_token_shortfall_and_excludes_unlisted_sources(spark):
    sizes = [("a", 100), ("b", 900), ("c", 500), ("d", 400), (None, 100)]
    documents = frame(
        spark,
        [
            (doc_id, source, "x", "p", size, "")
            for doc_id, (source, size) in enumerate(sizes)
        ],
        SCHEMA,
    )
    mixture = Mixture(
        {"source": {"a": 3, "b": 2, "c": 1, "d": 0, "absent": 9}}, fraction=0.5
    )
    tokens = expected_tokens(
        calibrate(documents, mixture, F.col("size")).toPandas(), "source"
    )
    assert dict(tokens) == pytest.approx(
        {"a": 100, "b": 600, "c": 300, "d": 0, "null": 0}, abs=0.2
    )


def test_logs_non_convergence_for_conflicting_targets(spark, caplog):
    documents = frame(
        spark, [(1, "a", "x", "p", 9, ""), (2, "b", "y", "p", 9, "")], SCHEMA
    )
    mixture = Mixture(
        {"source": {"a": 1, "b": 3}, "lang": {"x": 3, "y": 1}}, 0.5, max_sweeps=3
    )
    probabilities = collect_sorted_rows(
        calibrate(documents, mixture, F.col("size")).select("doc_id", "probability")
    )
    assert probabilities == [(1, pytest.approx(0.75)), (2, pytest.approx(0.25))]
    assert "still missed by 50.00%" in caplog.text


def test_sampling_edge_case_documents_is_independent_of_partitioning(spark):
    documents = frame(spark, make_edge_case_rows()).selectExpr(
        "*", "nullif(doc_id % 2, 0) AS source"
    )
    mixture = Mixture({"source": 0.0})
    calibrated = calibrate(documents, mixture)
    expected_counts = [
        (doc_id, len(split_words(text)))
        for doc_id, text in deduplicate_by_id(make_edge_case_rows()).items()
    ]
    assert (
        collect_sorted_rows(
            calibrated.where("probability BETWEEN 0 AND 1").select("doc_id", "n_tokens")
        )
        == expected_counts
    )
    sample = sample_mixture(documents.repartition(3), mixture)
    assert sample.columns == documents.columns
    assert collect_sorted_rows(sample.select("doc_id")) == collect_sorted_rows(
        calibrated.where("selected").select("doc_id")
    )


def test_default_mixture_matches_all_three_target_marginals(spark, given_folder):
    calibrated = queries.mixture_sample(spark, given_folder).toPandas()
    mixture = Mixture()
    token_budget = mixture.fraction * calibrated.n_tokens.sum()
    for column, exponent in mixture.targets.items():
        weights = calibrated.groupby(column).n_tokens.sum() ** exponent
        assert len(weights) > 1
        target_tokens = token_budget * weights / weights.sum()
        np.testing.assert_allclose(
            expected_tokens(calibrated, column), target_tokens, atol=1e-4 * token_budget
        )


def test_first_matching_rule_determines_topic(spark):
    documents = frame(
        spark, [(1, "Licensed, see http://example.org"), (2, "x = 1"), (3, None)]
    )
    topics = collect_sorted_rows(documents.select("doc_id", topic_by_rules()))
    assert topics == [(1, "legal"), (2, "technical"), (3, "general")]


@pytest.mark.parametrize(
    "options",
    [
        {"targets": {}},
        {"targets": {"lang": {}}},
        {"targets": {"lang": -1}},
        {"fraction": 2},
    ],
)
def test_rejects_invalid_mixture_settings(options):
    with pytest.raises(SettingsError):
        Mixture(**options)
