"""Shared operator utilities: deduplication by id, size-bounded batching and word tokenisation."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.batches import Batches
from cohortloom.functions.runs import (
    lengths_to_offsets,
    iter_bounded_slices,
    concat_ranges,
)
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.session import changed_settings, materialize_to_parquet

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 3 << 20

# The two multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null key and keep the first row per key, ordered by ``order_by``.

    Only the key column is shuffled to find duplicates. Full rows are shuffled only for duplicate
    keys.
    """
    df = df.where(F.col(key).isNotNull())
    key_counts = df.groupBy(key).count()
    duplicate_keys = materialize_to_parquet(
        key_counts.where("count > 1").select(key), "repeated-ids"
    )
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = with_join_hint(duplicate_keys)
    duplicate_rows = df.join(duplicate_keys, key, "left_semi").select(
        F.struct("*").alias("row")
    )
    sort_columns = [*(F.col("row")[name] for name in order_by), F.to_json("row")]
    row_number = F.row_number().over(
        Window.partitionBy(F.col("row")[key]).orderBy(*sort_columns)
    )
    first_rows = (
        duplicate_rows.withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )
    return _align_columns(
        df, df.join(duplicate_keys, key, "left_anti").union(first_rows)
    )


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Return one non-null (doc_id, text) row per id, keeping the text that sorts first."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return deduplicate_by_key(texts, "doc_id", "text")


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those listed in ``excluded``, preserving all columns."""
    excluded_ids = with_join_hint(
        materialize_to_parquet(excluded.select("doc_id"), "dropped-ids")
    )
    deduplicated = deduplicate_by_key(documents, "doc_id", "text")
    return _align_columns(
        documents, deduplicated.join(excluded_ids, "doc_id", "left_anti")
    )


def _align_columns(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name.replace('`', '``')}`" for name in reference_df.columns))


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to the size of a few chunks.

    Several copies of each batch are held off-heap, where they compete with the task's own arrays
    for memory.
    """
    return changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    )


def iter_text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``size`` bytes each, to bound task memory."""
    row_overhead = 256
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead, size
    )


def chunks(batches: Batches, column: str = "text", size: int = CHUNK_BYTES) -> Batches:
    """Split a task's batches into size-bounded chunks using ``iter_text_slices``."""
    release_memory()
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch[column], size)
        )
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class Words(NamedTuple):
    """The words in a batch of texts, dictionary-encoded as indices into a vocabulary."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.ids]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of ``length`` words, and the count per text."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all ``WORD_PATTERN`` matches, and each text's offsets into it."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values. Distinct inputs never collide."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each complete sliding window of ``length`` values."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
