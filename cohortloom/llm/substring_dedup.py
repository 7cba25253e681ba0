"""Substring deduplication across documents, using prefix-partitioned suffix trees.

The suffix tree of a corpus is far too large for one task, but suffixes with a common prefix form
an independent subtree. Prefixes are counted and extended until each covers few enough suffixes.
Adjacent prefixes are then packed into groups that fit in memory, and one task builds each group's
subtrees. A node at least ``window`` words deep marks a repeat. Merging the repeats that start at
consecutive word positions gives the maximal repeated spans of every document.

Each block of documents prunes its subtrees before the shuffle, which limits skew: a passage is
sent to its group once per block, even if a third of all documents contain it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import SettingsError
from cohortloom.functions.batches import (
    Batches,
    Columns,
    iter_sorted_groups,
    map_partitions,
)
from cohortloom.functions.runs import (
    from_binary,
    lengths_to_offsets,
    iter_bounded_slices,
    concat_ranges,
    run_offsets,
    run_starts,
    segment_sums,
    to_binary,
)
from cohortloom.llm.documents import (
    Words,
    chunks,
    select_document_texts,
    mix64,
    limit_batch_size,
    split_words,
)
from cohortloom.llm.parcels import pack_parcels, unpack_parcels
from cohortloom.llm.suffix_trees import PATH_WORDS, SYMBOL_BITS, Leaves
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.session import (
    changed_settings,
    get_cpu_bound_partitions,
    materialize_to_parquet,
)

WINDOW = 13
GROUP_SUFFIXES = 1 << 20

# The prefix table is broadcast, at 8 bytes per prefix. A larger corpus needs larger groups.
MAX_PREFIXES = 1 << 25

_BLOCK_BYTES = 4 << 20
_FIRST_PREFIX_WORDS = 3
_GROUPS_PER_TASK = 8
_PARCELS_SCHEMA = "target int, settled boolean, packed binary"
# The shuffled leaves are twice the size of the corpus, so delete the shuffle files after the job.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def repeated_spans(
    documents: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return the maximal repeated spans as (doc_id, starts, stops) for documents with repeats.

    Positions are zero-based word indices. A word is in a span if it lies within ``window``
    consecutive words that also occur in a document with a smaller id. Words are compared without
    normalization, and repeats within a single document are ignored. ``group_suffixes`` bounds task
    memory, at about 100 bytes per suffix, and never affects the result.
    """
    return _find_repeated_spans(
        select_document_texts(documents), window, group_suffixes
    )


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW,
    separator: str | None = None,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove each document's ``repeated_spans`` and return (doc_id, text, n_words, n_removed).

    The remaining words are joined with ``separator``, or by default keep their trailing whitespace.
    Null text is treated as empty, and texts shorter than the window keep all their words. Rows with
    a null id are dropped, duplicate ids keep the minimum text, and other columns are ignored.
    Empty input returns no rows.
    """

    def remove_spans(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches):
            words, offsets = split_words(chunk["text"])
            doc_starts = offsets[pc.list_parent_indices(chunk["starts"]).to_numpy()]
            starts, stops = (
                chunk[name].flatten().to_numpy() for name in ("starts", "stops")
            )
            keep_mask = np.ones(len(words), bool)
            keep_mask[concat_ranges(doc_starts + starts, stops - starts)] = False
            output_offsets = lengths_to_offsets(keep_mask)[offsets]
            if separator is None:
                text = _join_with_original_spacing(chunk["text"], keep_mask)
            else:
                word_lists = pa.LargeListArray.from_arrays(
                    output_offsets, words.filter(keep_mask)
                )
                text = pc.binary_join(word_lists, pa.scalar(separator, words.type))
            yield {
                "doc_id": chunk["doc_id"],
                "text": text,
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
            }

    texts = select_document_texts(documents)
    spans = with_join_hint(_find_repeated_spans(texts, window, group_suffixes))
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return map_partitions(texts.join(spans, "doc_id", "left"), remove_spans, schema)


def compute_group_boundaries(
    texts: DataFrame, window: int, group_suffixes: int
) -> np.ndarray:
    """Return the lower-bound path of each prefix group, in ascending order.

    Each pass counts all suffixes by prefix. An oversized prefix is split by extending it with the
    estimated number of words needed to fit. A maximum-length prefix cannot be split and relies on
    pruning to reduce its size.
    """
    max_length = min(window, PATH_WORDS)
    paths = np.zeros(1, np.uint64)
    lengths = np.zeros(1, np.int64)
    extra_words = np.array([min(_FIRST_PREFIX_WORDS, max_length)])
    while extra_words.any():
        n_children = 1 << SYMBOL_BITS * extra_words
        if n_children.sum() > MAX_PREFIXES:
            raise SettingsError(
                f"this corpus needs groups of more than {group_suffixes} suffixes"
            )
        lengths = np.repeat(lengths + extra_words, n_children)
        extensions = (
            concat_ranges(np.zeros_like(extra_words), n_children)
            << 64 - SYMBOL_BITS * lengths
        )
        paths = np.repeat(paths, n_children) + extensions.view(np.uint64)
        counts = _count_suffixes(texts, window, paths)

        balanced_size = -(
            -counts.sum() // (8 * get_cpu_bound_partitions(texts.sparkSession))
        )
        starts = [
            group.start
            for group in iter_bounded_slices(counts, min(group_suffixes, balanced_size))
        ]
        paths, lengths, counts = (
            paths[starts],
            lengths[starts],
            np.add.reduceat(counts, starts),
        )
        words_needed = np.log2(np.maximum(counts / group_suffixes, 1)) / SYMBOL_BITS
        extra_words = np.minimum(
            np.ceil(words_needed).astype(np.int64), max_length - lengths
        )
    return paths


def _iter_block_leaves(batches: Batches, window: int) -> Iterator[Leaves]:
    for chunk in chunks(batches, size=_BLOCK_BYTES):
        yield Leaves.of(chunk["doc_id"].to_numpy(), Words.of(chunk["text"]), window)


def _count_suffixes(texts: DataFrame, window: int, paths: np.ndarray) -> np.ndarray:
    """Count the suffixes in each range, using the sorted ``paths`` as lower bounds."""
    broadcast_paths = texts.sparkSession.sparkContext.broadcast(paths)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(len(broadcast_paths.value), np.int64)
        for leaves in _iter_block_leaves(batches, window):
            prefixes = (
                np.searchsorted(broadcast_paths.value, np.sort(leaves.path), "right")
                - 1
            )
            offsets = run_offsets(prefixes)
            counts[prefixes[offsets[:-1]]] += np.diff(offsets)
        yield {"prefix": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(texts, count_partition, "prefix bigint, n bigint")
    totals = partial_counts.groupBy("prefix").agg(F.sum("n").alias("n")).toArrow()
    broadcast_paths.unpersist()
    counts = np.zeros(len(paths), np.int64)
    counts[totals["prefix"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _find_repeated_spans(
    texts: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Find spans by shuffling leaves by prefix group, then repeat positions by document bucket.

    Both shuffles pack many records into each row. Repeats already found within a block go through
    the first shuffle to an arbitrary task, which forwards them unchanged.
    """
    if window < 1 or group_suffixes < 1:
        raise SettingsError("window and group_suffixes must be positive")
    spark = texts.sparkSession
    with limit_batch_size(spark):
        boundaries = spark.sparkContext.broadcast(
            compute_group_boundaries(texts, window, group_suffixes)
        )
    n_tasks = max(
        get_cpu_bound_partitions(spark), len(boundaries.value) // _GROUPS_PER_TASK
    )
    n_buckets = n_tasks * _GROUPS_PER_TASK // 2

    def partition_leaves(batches: Batches) -> Iterator[Columns]:
        for leaves in _iter_block_leaves(batches, window):
            retained, repeats = leaves.prune()
            groups = np.searchsorted(boundaries.value, retained.path, "right") - 1
            offsets = run_offsets(groups)
            yield {
                "target": groups[offsets[:-1]],
                "settled": False,
                "packed": retained.pack(offsets),
            }
            yield from _pack_by_bucket([repeats], n_buckets)

    def shuffle_by_target(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_tasks, "target").sortWithinPartitions("target")

    leaves = shuffle_by_target(map_partitions(texts, partition_leaves, _PARCELS_SCHEMA))
    starts = map_partitions(
        leaves, partial(_search_subtrees, group_suffixes, n_buckets), _PARCELS_SCHEMA
    )
    schema = "doc_id bigint, starts array<int>, stops array<int>"
    spans = map_partitions(
        shuffle_by_target(starts), partial(_merge_spans, window), schema
    )
    with limit_batch_size(spark), changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_to_parquet(spans, "repeated-spans")


def _search_subtrees(
    group_suffixes: int, n_buckets: int, batches: Batches
) -> Iterator[Columns]:
    """Build each group's subtrees from its packed leaves and emit the start positions of repeats.

    A group can only be oversized because of a single hot path, and is then pruned incrementally.
    """
    repeat_buffer: list[Leaves] = []
    for target, group_batches in iter_sorted_groups(batches, "target"):
        leaf_buffer, n_unpruned = [], 0
        for batch in group_batches:
            if len(passthrough := batch["packed"].filter(batch["settled"])):
                yield {"target": target, "settled": True, "packed": passthrough}
            leaf_buffer.append(
                Leaves.unpack(batch["packed"].filter(pc.invert(batch["settled"])))
            )
            if (n_unpruned := n_unpruned + len(leaf_buffer[-1].path)) > group_suffixes:
                retained, repeats = Leaves.joined(leaf_buffer).prune()
                leaf_buffer, n_unpruned = [retained], 0
                yield from _pack_by_bucket([repeats], n_buckets)
        if n_unpruned:
            repeat_buffer.append(Leaves.joined(leaf_buffer).prune()[1])
        if sum(len(repeats.path) for repeats in repeat_buffer) > group_suffixes:
            yield from _pack_by_bucket(repeat_buffer, n_buckets)
            repeat_buffer = []
    yield from _pack_by_bucket(repeat_buffer, n_buckets)


def _merge_spans(window: int, batches: Batches) -> Iterator[Columns]:
    """Merge overlapping or adjacent repeats within each document."""
    for _, group_batches in iter_sorted_groups(batches, "target"):
        column_chunks = zip(
            *(unpack_parcels(batch["packed"], 3) for batch in group_batches),
            strict=True,
        )
        doc_ids, starts, lengths = _merge_runs(
            *map(np.concatenate, column_chunks), reach=window - 1
        )
        offsets = run_offsets(doc_ids)
        yield {
            "doc_id": doc_ids[offsets[:-1]],
            "starts": pa.LargeListArray.from_arrays(offsets, starts),
            "stops": pa.LargeListArray.from_arrays(
                offsets, starts + lengths + window - 1
            ),
        }


def _pack_by_bucket(repeats: list[Leaves], n_buckets: int) -> Iterator[Columns]:
    """Run-length encode consecutive leaf positions and pack one row per document bucket."""
    if not repeats:
        return
    leaves = Leaves.joined(repeats)
    runs = _merge_runs(
        leaves.doc_id, leaves.position, np.ones_like(leaves.position), reach=0
    )
    buckets = (mix64(runs[0].view(np.uint64)) % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    packed = pack_parcels(offsets, *(column[order] for column in runs))
    yield {"target": buckets[order[offsets[:-1]]], "settled": True, "packed": packed}


def _merge_runs(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort disjoint runs and merge those in the same document with a gap of at most ``reach``."""
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts, stops = doc_ids[order], starts[order], (starts + lengths)[order]
    is_start = run_starts(doc_ids)
    is_start[1:] |= starts[1:] > stops[:-1] + reach
    return (
        doc_ids[is_start],
        starts[is_start],
        stops[np.roll(is_start, -1)] - starts[is_start],
    )


def _join_with_original_spacing(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    """Remove the words where the ``kept`` mask is false, along with their trailing whitespace."""
    content, offsets = from_binary(texts)
    in_word = np.append(
        (content != 0x20) & ((content < 0x09) | (content > 0x0D)), False
    )
    is_boundary = run_starts(in_word) & in_word
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_mask = ~in_word[boundaries[:-1]]
    segment_mask[~segment_mask] = kept
    lengths = np.diff(boundaries)
    new_offsets = lengths_to_offsets(
        segment_sums(lengths * segment_mask, np.searchsorted(boundaries, offsets))
    )
    return to_binary(content[np.repeat(segment_mask, lengths)], new_offsets).view(
        pa.large_string()
    )
