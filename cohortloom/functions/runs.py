"""Ragged arrays: variable-length lists stored as a flat NumPy array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the last axis. Empty lists sum to 0."""
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return totals


def iter_bounded_slices(lengths: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive lists with at most ``max_values`` values in total.

    A list longer than ``max_values`` gets its own slice.
    """
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def from_binary(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values, read as ``dtype``, and offsets of a non-null string or binary column."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary column with one value per list, or per row if ``offsets`` is omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
