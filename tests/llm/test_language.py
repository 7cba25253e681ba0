"""Test language identification: held-out accuracy, calibration and rejection."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm import language, queries
from cohortloom.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import frame, read_input_rows, make_edge_case_rows, split_words

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def documents(spark, given_folder):
    return queries.read_table(spark, given_folder, "documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.where("doc_id % 2 = 0"))


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, given_folder):
    labels = dict(read_input_rows(given_folder, columns=["doc_id", "lang"]))
    predictions = queries.document_languages(spark, given_folder).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.005


def test_scores_are_calibrated_on_short_excerpts(model, given_folder):
    rng, excerpts, labels = Random(0), [], []
    for doc_id, text, lang in read_input_rows(
        given_folder, columns=["doc_id", "text", "lang"]
    ):
        for n_words in (1, 1, 2, 3, 5) if doc_id % 2 else ():
            start = rng.randrange(len(words := split_words(text)))
            excerpts.append(" ".join(words[start : start + n_words]))
            labels.append(lang)
    predictions = model.predict(pa.array(excerpts))
    is_correct = np.array(predictions.field("lang_pred").to_pylist()) == labels
    scores = predictions.field("score").to_numpy()
    for low, high in [(0.1, 0.7), (0.7, 0.95), (0.95, 1)]:
        in_bin = (low < scores) & (scores <= high)
        assert is_correct[in_bin].mean() == pytest.approx(
            scores[in_bin].mean(), abs=0.12
        )


def test_rejects_scripts_not_seen_in_training(model):
    # Synthetic sentences in Cyrillic, Chinese and Greek scripts.
    texts = ["река поднялась за ночь " * 40, "河水一夜之间上涨", "ο ποταμός ανέβηκε"]
    for prediction in model.predict(pa.array(texts)).to_pylist():
        assert prediction["rejected"] and prediction["lang_pred"] in model.languages


def test_long_text_prediction_is_not_biased_towards_prefix(model, given_folder):
    texts = dict(read_input_rows(given_folder, columns=["lang", "text"]))
    english, german = (
        texts[lang] * (10**6 // len(texts[lang])) for lang in ("en", "de")
    )
    assert (
        model.predict(pa.array([f"{english} {german * 5}"]))[0]["lang_pred"].as_py()
        == "de"
    )


def test_returns_prediction_for_every_edge_case_row(spark, model, as_on_a_cluster):
    input_rows = make_edge_case_rows("12 34 ... ²", "ª")
    predictions = identify_languages(frame(spark, input_rows), model).collect()
    assert sorted(map(str, input_rows)) == sorted(str(row[:2]) for row in predictions)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_fits_on_few_rows_and_predicts_undetermined_without_training_data(spark):
    labelled_rows = [
        (1, "aaa aab", "a"),
        (2, "zzy zzz", "z"),
        (3, "qqq", None),
        (4, None, "n"),
    ]
    small_model = fit_language_model(
        frame(spark, [*labelled_rows, (5, "123", "d")] * 2, LABELLED_SCHEMA)
    )
    assert small_model.languages == ("a", "z")
    assert small_model.predict(pa.array(["AAB", "zzz"])).field(
        "lang_pred"
    ).to_pylist() == ["a", "z"]
    empty_model = fit_language_model(frame(spark, labelled_rows[2:], LABELLED_SCHEMA))
    assert empty_model.predict(pa.array(["aab"])).field("lang_pred").to_pylist() == [
        "und"
    ]


def test_training_sample_is_bounded_and_independent_of_ids_duplicates_and_partitioning(
    documents,
):
    config = TrainingConfig(sample_bytes=100_000)
    sample = language._sample_training_texts(documents, config)
    assert (
        50_000
        < sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= 100_000
    )
    assert len(sample["lang"].unique()) == 4
    repartitioned_df = documents.select("text", "lang").repartition(5)
    assert language._sample_training_texts(
        repartitioned_df.union(repartitioned_df), config
    ).equals(sample)
