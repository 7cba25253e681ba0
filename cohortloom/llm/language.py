"""Language identification using averaged subword embeddings and a linear softmax classifier.

The subwords of a text are the byte n-grams of its lower-cased words, hashed into a fixed-size table.
The model is trained by stochastic gradient descent on a bounded sample. Part of that sample is held
out to calibrate the probabilities and the two thresholds below which a prediction is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.errors import SettingsError
from cohortloom.functions.runs import (
    from_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from cohortloom.llm.documents import (
    Words,
    deduplicate_by_key,
    release_memory,
    limit_batch_size,
    iter_text_slices,
)
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.session import broadcast_object, materialize_to_parquet, workspace

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Digits and punctuation carry little language signal, so treat them as word separators.
_LETTER_BYTES = np.array(
    [byte * (byte > 127 or chr(byte).isalpha()) for byte in range(256)], "u1"
)
_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 18
# Fibonacci hashing: 2^32 divided by the golden ratio spreads n-grams across the buckets.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXAMPLE_LENGTH = 64
_MINI_BATCH_SIZE = 32
_CALIBRATION_INTERVAL = 5
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``sample_bytes`` caps the sample size, split equally across languages.

    Texts are deduplicated and sampled whole, so a text over the per-language budget is never used.
    Each rejection threshold is calibrated to reject a ``false_rejections`` fraction of correct
    predictions on short excerpts. Full documents are easier, and are rejected far less often.
    """

    sample_bytes: int = 3 << 20
    dimensions: int = 16
    epochs: int = 2
    least_steps: int = 200
    learning_rate: float = 1.0
    false_rejections: float = 0.005
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.sample_bytes, self.dimensions, self.epochs) < 1:
            raise SettingsError("sample_bytes, dimensions and epochs must be positive")
        if not 0 <= self.false_rejections < 1:
            raise SettingsError("false_rejections must be a share")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose size depends only on the number of languages.

    Averaging and the output layer are both linear, so ``table`` stores their product: a row of
    logits per language, a row that flags the buckets seen in training, and a row of ones. The
    mean logits are multiplied by ``sharpness * n_subwords ** growth`` before the softmax.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.0
    least_familiar: float = 0.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its probability and a rejection flag."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        words = Words.of(pc.utf8_lower(texts))
        text_scores = _score_texts(
            self.table, _Subwords.of(words), words.ids, words.offsets
        )
        probs = text_scores.chances(self.sharpness, self.growth)
        score = np.where(is_scorable, probs.max(axis=0), 0.0)
        lang_indices = np.where(is_scorable, probs.argmax(axis=0), len(self.languages))
        below_threshold = (score < self.least_score) | (
            text_scores.familiar < self.least_familiar
        )
        columns = [
            pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score,
            ~is_scorable | below_threshold,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using rows with a label and at least one letter.

    Duplicate rows count once, and other columns are ignored. If no rows qualify, the model has no
    languages and classifies every text as undetermined.
    """
    sample = _sample_training_texts(labelled_df, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return LanguageModel((), np.zeros((3, 1 + (1 << _BUCKET_BITS)), np.float32))
    rng = np.random.default_rng(config.seed)
    words = Words.of(pc.utf8_lower(sample["text"].combine_chunks()))
    subwords = _Subwords.of(words)
    offsets = _example_offsets(words.offsets, rng)
    text_indices = np.searchsorted(words.offsets, offsets[:-1], "right") - 1
    holdout_mask = (sample["place"].to_numpy() % _CALIBRATION_INTERVAL == 0)[
        text_indices
    ]
    examples = _Examples(words.ids, offsets, labels[text_indices])

    table = _train_sgd(
        subwords, examples, np.flatnonzero(~holdout_mask), len(languages), config, rng
    )
    text_scores = _score_texts(table, subwords, words.ids, offsets)
    calibration_mask = (holdout_mask if holdout_mask.any() else ~holdout_mask) & (
        text_scores.n_subwords > 1
    )
    text_scores = _TextScores(
        *(values[..., calibration_mask] for values in text_scores)
    )
    calibration_params = _calibrate(
        text_scores, examples.labels[calibration_mask], config.false_rejections
    )
    return LanguageModel(tuple(languages), table, *calibration_params)


def predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str = "text"
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``rejected``, predicted from the full text.

    Text that is null or has no letters is labelled ``und`` with score 0 and rejected. Other text is
    assigned a trained language, with ties broken by name. It is rejected if its score is too low or
    too few of its subwords were seen in training, as happens with an unseen language.
    """
    broadcast_model = broadcast_object(spark, model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        release_memory()
        slices = list(iter_text_slices(texts)) or [slice(0)]
        return pa.concat_arrays(
            [broadcast_model.value.predict(texts[rows]) for rows in slices]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each field or filter.
    return predict.asNondeterministic()(F.make_valid_utf8(text_col))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``predict_language`` fields to every row, replacing columns with the same names."""
    base_df = documents.drop("lang_pred", "score", "rejected")
    prediction = predict_language(documents.sparkSession, model)
    predictions_df = base_df.select(
        F.struct("*").alias("row"), prediction.alias("found")
    )
    return predictions_df.select("row.*", "found.*")


def drop_rejected(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return accepted documents with all their columns, filling null ``lang`` with the prediction.

    Rows with a null ID are dropped. The rest are deduplicated by ID, keeping the minimum text value.
    """
    spark = documents.sparkSession
    deduped_df = deduplicate_by_key(documents, "doc_id", "text")
    predictions_df = deduped_df.select(
        "doc_id", "lang", predict_language(spark, model).alias("found")
    )
    with limit_batch_size(spark):
        changes_df = materialize_to_parquet(
            predictions_df.where("found.rejected OR lang IS NULL").drop("lang"),
            "languages",
        )
    rows_df = deduped_df.select("doc_id", F.struct("*").alias("row"))
    accepted_df = rows_df.join(with_join_hint(changes_df), "doc_id", "left").where(
        "found.rejected IS NOT TRUE"
    )
    labelled_row = F.col("row").withField(
        "lang", F.coalesce("row.lang", "found.lang_pred")
    )
    return accepted_df.select(labelled_row.alias("row")).select("row.*")


def _sample_training_texts(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample each language's distinct texts in ascending hash order, up to its byte budget.

    The scan prefilters by hash to a few times the budget, so that little text is shuffled.
    """
    candidates_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.octet_length("text").alias("n_bytes"),
        (F.xxhash64(F.lit(config.seed), "text") / 2.0**64 + 0.5).alias("draw"),
    )
    with workspace(labelled_df.sparkSession, "language") as materialize:
        distinct_bytes = F.approx_count_distinct("draw") * F.percentile_approx(
            "n_bytes", 0.5, 100
        )
        lang_stats_df = materialize(
            candidates_df.groupBy("lang").agg(
                distinct_bytes.alias("total"), F.min("draw")
            )
        )
        byte_budget = config.sample_bytes // max(lang_stats_df.count(), 1)
        window = Window.partitionBy("lang").orderBy("draw")
        return (
            candidates_df.join(
                with_join_hint(lang_stats_df.toDF("lang", "total", "least")), "lang"
            )
            .where(
                f"draw <= least + 2 * {byte_budget}D / total AND n_bytes <= {byte_budget}"
            )
            .dropDuplicates(["lang", "draw"])
            .withColumns(
                {"used": F.sum("n_bytes").over(window), "place": F.rank().over(window)}
            )
            .where(F.col("used") <= byte_budget)
            .select("lang", F.make_valid_utf8("text").alias("text"), "place")
            .toArrow()
            .sort_by([("lang", "ascending"), ("place", "ascending")])
        )


class _Subwords(NamedTuple):
    """Hash buckets of each distinct word's n-grams. Bucket 0 is padding and is never trained."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Subwords":
        vocabulary = words.vocabulary.cast(pa.string())
        content, offsets = from_binary(
            pc.binary_join_element_wise(" ", vocabulary, " ", "")
        )
        n_bytes = len(content)
        padded = np.pad(_LETTER_BYTES[content], (0, max(_NGRAM_SIZES)))
        buckets = np.empty((n_bytes, len(_NGRAM_SIZES)), np.int32)
        ngrams = padded[:n_bytes].astype(np.uint32)
        within_word = np.ones(n_bytes, bool)
        for column, size in enumerate(_NGRAM_SIZES):
            next_bytes = padded[size - 1 :][:n_bytes]
            ngrams = ngrams << 8 | next_bytes
            hashes = (ngrams * _HASH_MULTIPLIER + (size << 29)) >> (32 - _BUCKET_BITS)
            buckets[:, column] = (hashes + 1) * (within_word & (ngrams > 0))
            within_word &= next_bytes > 0
        return cls(buckets.ravel(), offsets * len(_NGRAM_SIZES))


class _Examples(NamedTuple):
    word_ids: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray


class _TextScores(NamedTuple):
    """Per-text mean logits, fraction of subwords seen in training, and total subword count."""

    logits: np.ndarray
    familiar: np.ndarray
    n_subwords: np.ndarray

    def chances(self, logit_scale: float, length_exponent: float) -> np.ndarray:
        return _softmax(self.logits * (logit_scale * self.n_subwords**length_exponent))


def _score_texts(
    table: np.ndarray, subwords: _Subwords, word_ids: np.ndarray, offsets: np.ndarray
) -> _TextScores:
    """Score texts one language at a time, summing once per distinct word and then per text."""
    totals = np.empty((len(table), len(offsets) - 1))
    for row, values in enumerate(table):
        word_totals = segment_sums(
            values.take(subwords.buckets), subwords.offsets
        ).astype(np.float64)
        totals[row] = segment_sums(word_totals.take(word_ids), offsets)
    n_subwords = np.maximum(totals[-1], 1)
    return _TextScores(totals[:-2] / n_subwords, totals[-2] / n_subwords, n_subwords)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def _example_offsets(text_offsets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return offsets that split texts into random-length examples, so training covers short texts."""
    n_words = text_offsets[-1]
    split_points = np.cumsum(
        (_MAX_EXAMPLE_LENGTH ** rng.random(n_words)).astype(np.int64)
    )
    return np.union1d(split_points[split_points < n_words], text_offsets)


def _iter_mini_batches(
    train_indices: np.ndarray, config: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.float32]]:
    """Yield shuffled mini-batches, each with a learning rate that decays linearly to zero."""
    steps_per_epoch = -(-len(train_indices) // _MINI_BATCH_SIZE)
    epochs = max(config.epochs, -(-config.least_steps // steps_per_epoch))
    for epoch in range(epochs):
        for step, batch in enumerate(
            np.array_split(rng.permutation(train_indices), steps_per_epoch)
        ):
            progress = (epoch + step / steps_per_epoch) / epochs
            yield batch, np.float32(config.learning_rate * (1 - progress))


def _train_sgd(
    subwords: _Subwords,
    examples: _Examples,
    train_indices: np.ndarray,
    n_languages: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimise cross-entropy. Embeddings start at zero, so unseen subwords favour no language."""
    embeddings = np.zeros((1 + (1 << _BUCKET_BITS), config.dimensions), np.float32)
    output_weights = rng.normal(0, 0.5, (n_languages, config.dimensions)).astype(
        np.float32
    )
    seen_mask = np.zeros(len(embeddings), np.float32)
    n_words = np.diff(examples.offsets)
    n_slots = np.diff(subwords.offsets)
    for batch, learning_rate in _iter_mini_batches(train_indices, config, rng):
        word_ids = examples.word_ids[
            concat_ranges(examples.offsets[batch], n_words[batch])
        ]
        row_indices = np.repeat(
            offsets_to_parent_indices(lengths_to_offsets(n_words[batch])),
            n_slots[word_ids],
        )
        slot_buckets = subwords.buckets[
            concat_ranges(subwords.offsets[word_ids], n_slots[word_ids])
        ]
        buckets, col_indices = np.unique(
            slot_buckets[slot_buckets > 0], return_inverse=True
        )
        flat_indices = row_indices[slot_buckets > 0] * len(buckets) + col_indices
        counts = np.bincount(flat_indices, minlength=len(batch) * len(buckets)).astype(
            np.float32
        )
        frequencies = counts.reshape(len(batch), len(buckets))
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

        mean_embeddings = frequencies @ embeddings[buckets]
        logit_grads = _softmax(output_weights @ mean_embeddings.T)
        logit_grads[examples.labels[batch], np.arange(len(batch))] -= 1
        embeddings[buckets] -= frequencies.T @ (
            learning_rate * logit_grads.T @ output_weights
        )
        output_weights -= (
            learning_rate / _MINI_BATCH_SIZE * logit_grads @ mean_embeddings
        )
        seen_mask[buckets] = 1
    non_padding_mask = np.arange(len(embeddings)) > 0
    return np.vstack(
        [output_weights @ embeddings.T, seen_mask, non_padding_mask], dtype=np.float32
    )


def _calibrate(
    text_scores: _TextScores, labels: np.ndarray, false_rejection_rate: float
) -> tuple[float, float, float, float]:
    """Return the maximum-likelihood ``sharpness`` and ``growth``, then both rejection thresholds.

    When nearly all predictions are confident, quantiles alone would reject valid texts. Both
    thresholds are capped at 0.5, so a probability or subword coverage of one half is always enough.
    """

    def log_loss(scale_params: tuple[float, float]) -> float:
        label_probs = text_scores.chances(*scale_params)[labels, np.arange(len(labels))]
        return -np.log(label_probs + 1e-9).mean()

    scale_params = min(
        product(np.geomspace(0.05, 4, 20), np.linspace(0, 0.5, 6)), key=log_loss
    )
    probs = text_scores.chances(*scale_params)
    is_correct = probs.argmax(axis=0) == labels
    thresholds = (
        (
            min(np.quantile(values[is_correct], false_rejection_rate), 0.5)
            if is_correct.any()
            else 0.5
        )
        for values in (probs.max(axis=0), text_scores.familiar)
    )
    return tuple(map(float, (*scale_params, *thresholds)))
