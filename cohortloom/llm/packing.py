"""Bin-pack documents into fixed-capacity training sequences, splitting only oversized documents.

A sequence holds at most two pieces longer than a third of its capacity, so those pieces are paired
by greedy matching. The smaller pieces are then packed using best-fit decreasing.

Pieces of equal length are interchangeable, so both steps run on a histogram of piece lengths, which
has at most ``capacity`` entries, and produce a single packing plan for the whole corpus. Each piece
is mapped to its position in the plan by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import InputError, SettingsError
from cohortloom.functions.batches import Batches, Columns, map_partitions
from cohortloom.functions.runs import concat_ranges, to_binary
from cohortloom.llm.documents import chunks, limit_batch_size
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.operators.numbering import add_row_number_by_bucket
from cohortloom.session import get_shuffle_partitions, materialize_to_parquet

CAPACITY = 1024

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """Maps ``count`` equal-length pieces to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_documents(
    documents: DataFrame, encoder: Broadcast, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids). A document is split only if it exceeds the
    capacity, and only its first piece can be shorter than the capacity. A null or empty text
    encodes to just the end token. Every row is treated as a document, even with a null or duplicate
    id, so a corpus can repeat texts intentionally. Other columns are ignored.
    """
    if capacity < 1:
        raise SettingsError("capacity must be positive")

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches):
            token_ids, offsets = encoder.value.encode(chunk["text"])
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            stop = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            start = np.maximum(stop - capacity, 0)
            yield {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": start,
                "length": stop - start,
                "ids": to_binary(
                    token_ids, np.append(offsets[doc_idx] + start, len(token_ids))
                ),
            }

    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_partitions(texts, tokenize_and_split, _PIECES_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0, and each sequence's pieces are contiguous from offset 0. Ties on length
    are broken by a hash of the id. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and all other columns are preserved. Empty input returns no rows.
    """
    with limit_batch_size(pieces.sparkSession):
        pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )
    n_buckets = get_shuffle_partitions(pieces.sparkSession)
    ranked = add_row_number_by_bucket(
        pieces.select("length", F.struct("*").alias("row")),
        "rank",
        bucket=f"pmod(xxhash64(row.doc_id, row.piece), {n_buckets})",
        order=["row"],
        within=["length"],
    )
    return (
        ranked.join(with_join_hint(plan), "length")
        .withColumn("place", F.expr("rank - first_rank"))
        .where("place BETWEEN 0 AND count - 1")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from the number of pieces of each length.

    Runtime and plan size depend only on the number of distinct lengths, not the number of pieces.
    """
    plan = _PackingPlan(capacity)
    remaining = Counter(counts)
    large_lengths = sorted(length for length in +remaining if 3 * length > capacity)
    while large_lengths:
        length = large_lengths[-1]
        candidates = large_lengths[: bisect_left(large_lengths, capacity - length + 1)]
        if candidates and candidates[-1] == length and remaining[length] == 1:
            candidates.pop()
        piece_lengths = [length, *candidates[-1:]]
        n_sequences = min(
            remaining[size] // piece_lengths.count(size) for size in piece_lengths
        )
        plan.open(n_sequences, piece_lengths)
        for size in piece_lengths:
            remaining[size] -= n_sequences
            if not remaining[size]:
                del large_lengths[bisect_left(large_lengths, size)]
    for length in sorted(+remaining, reverse=True):
        plan.best_fit(length, remaining[length])
    return plan.placements


class _PackingPlan:
    """Bin-packing state that tracks sequences with the same layout as a range of sequence ids."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.n_sequences = capacity, 0
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self.gaps: list[int] = []
        self.by_gap: defaultdict[int, list[range]] = defaultdict(list)

    def open(self, n_sequences: int, piece_lengths: list[int]) -> None:
        sequences = range(self.n_sequences, self.n_sequences + n_sequences)
        gap = self.capacity
        self.n_sequences += n_sequences
        for length in piece_lengths:
            gap = self._put(sequences, gap, length, 1)
        self._shelve(sequences, gap)

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of the given ``length`` into the smallest gaps that fit them.

        A gap remains the best fit while it has room, so it is filled with as many pieces as
        possible in one step.
        """
        while count:
            if not self.gaps or self.gaps[-1] < length:
                self.open(-(-count // (self.capacity // length)), [])
            gap_idx = bisect_left(self.gaps, length)
            gap = self.gaps[gap_idx]
            sequences = self.by_gap[gap].pop()
            if not self.by_gap[gap]:
                del self.gaps[gap_idx]
            per_sequence = min(gap // length, count)
            used = sequences[: count // per_sequence]
            self._shelve(used, self._put(used, gap, length, per_sequence))
            self._shelve(sequences[len(used) :], gap)
            count -= len(used) * per_sequence

    def _put(self, sequences: range, gap: int, length: int, per_sequence: int) -> int:
        count = len(sequences) * per_sequence
        offset = self.capacity - gap
        self.placements.append(
            Placement(
                length,
                self.placed[length],
                count,
                sequences.start,
                per_sequence,
                offset,
            )
        )
        self.placed[length] += count
        return gap - per_sequence * length

    def _shelve(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            if not self.by_gap[gap]:
                insort(self.gaps, gap)
            self.by_gap[gap].append(sequences)
