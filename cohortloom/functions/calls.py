"""Genotype calls as NumPy matrices and as packed records with four calls per byte.

A call matrix is ``uint8``, with a row per variant and a column per sample. A call is 0, 1 or 2
copies of the counted allele, or ``MISSING``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MISSING = 3
BLOCK_CALLS = 1 << 21


class CallEncoding:
    """A two-bit call encoding, least significant bits first; ``calls[code]`` is the decoded call."""

    def __init__(self, calls: tuple[int, int, int, int]) -> None:
        shifts = np.arange(0, 8, 2)
        codes = (np.arange(256)[:, None] >> shifts) & 3
        self._filler = calls[0]
        self._decoded = np.array(calls, np.uint8)[codes].view("<u4").ravel()
        self._recoded = (
            (np.argsort(calls)[codes] << shifts).sum(axis=1).astype(np.uint8)
        )

    def unpack(self, packed: np.ndarray, n_samples: int) -> np.ndarray:
        return np.take(self._decoded, packed).view(np.uint8)[..., :n_samples]

    def pack(self, calls: np.ndarray) -> np.ndarray:
        """Pack calls along the last axis, padding with zero bits."""
        *leading_dims, n_samples = calls.shape
        padded = np.full(
            (*leading_dims, 4 * record_size(n_samples)), self._filler, np.uint8
        )
        padded[..., :n_samples] = calls
        words = padded.view("<u4")
        return np.take(
            self._recoded, (words | words >> 6 | words >> 12 | words >> 18) & 255
        )


BED = CallEncoding((2, MISSING, 1, 0))


class CallCounts(NamedTuple):
    """Per-variant sample counts for each genotype call."""

    n0: np.ndarray
    n1: np.ndarray
    n2: np.ndarray
    n_missing: np.ndarray

    @property
    def n_called(self) -> np.ndarray:
        return self.n0 + self.n1 + self.n2

    @property
    def copies(self) -> np.ndarray:
        return self.n1 + 2 * self.n2

    @property
    def frequency(self) -> np.ndarray:
        """Frequency of the counted allele, or 0 if all calls are missing."""
        return self.copies / np.maximum(2 * self.n_called, 1)

    @property
    def maf(self) -> np.ndarray:
        """Minor allele frequency. Uses one division so values at a threshold compare equal."""
        return (self.n1 + 2 * np.minimum(self.n0, self.n2)) / np.maximum(
            2 * self.n_called, 1
        )


def record_size(n_samples: int) -> int:
    return (n_samples + 3) // 4


def variants_per_block(n_samples: int) -> int:
    """Return the number of variants to decode at a time to bound task memory usage."""
    return max(BLOCK_CALLS // max(n_samples, 1), 16)


def genotype_column(columns: list[str]) -> str:
    """Return the name of the column that holds a variant table's calls."""
    return "bed_record" if "bed_record" in columns else "calls"


def count_true(mask: np.ndarray, axis: int) -> np.ndarray:
    return mask.view(np.uint8).sum(axis=axis, dtype=np.uint32).astype(np.int64)


def count_calls(calls: np.ndarray) -> CallCounts:
    n1, n2, n_missing = (count_true(calls == call, axis=1) for call in (1, 2, MISSING))
    return CallCounts(calls.shape[1] - n1 - n2 - n_missing, n1, n2, n_missing)


def count_packed(records: np.ndarray, n_samples: int) -> CallCounts:
    """Compute the same counts as ``count_calls`` without unpacking the records."""
    bitmask = np.packbits(np.tile([True, False], n_samples), bitorder="little")[
        : records.shape[1]
    ]
    low = records & bitmask
    high = records >> 1 & bitmask
    n0, n1, n_missing = (
        np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        for bits in (low & high, high & ~low, low & ~high)
    )
    return CallCounts(n0, n1, n_samples - n0 - n1 - n_missing, n_missing)


def standardise(calls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return standardised calls and a mask of polymorphic variants.

    Calls are centred on 2f and divided by sqrt(2f(1-f)), where f is the allele frequency.
    Missing calls and all calls of monomorphic variants become 0.
    """
    mean = 2 * count_calls(calls).frequency[:, None]
    variance = mean * (1 - mean / 2)
    scaled = calls - mean
    scaled /= np.sqrt(np.where(variance > 0, variance, 1))
    scaled[calls == MISSING] = 0
    return scaled, variance[:, 0] > 0


def decode_call_matrix(column: pa.Array, n_samples: int) -> np.ndarray:
    """Decode packed records or call lists, validating their length against ``n_samples``."""
    if not pa.types.is_list(column.type):
        if not _all_equal(pc.binary_length(column), record_size(n_samples)):
            raise ValueError(
                f"a genotype record's length does not fit {n_samples} samples"
            )
        return BED.unpack(binary_to_matrix(column), n_samples)
    if not _all_equal(pc.list_value_length(column), n_samples):
        raise ValueError(f"a variant's call count differs from the {n_samples} samples")
    values = column.flatten()
    calls = values.fill_null(MISSING).to_numpy().view(np.uint8)
    if np.count_nonzero(calls > 2) != values.null_count:
        raise ValueError("a call is not 0, 1, 2 or null")
    return calls.reshape(len(column), n_samples)


def _all_equal(lengths: pa.Array, expected: int) -> bool:
    return lengths.null_count == 0 and bool((lengths.to_numpy() == expected).all())


def binary_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = len(column[0].as_buffer()) if len(column) else 0
    if width == 0:
        return np.empty((len(column), 0), np.uint8)
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    start = int(np.frombuffer(offsets, np.int32)[column.offset])
    return np.frombuffer(data, np.uint8, len(column) * width, start).reshape(-1, width)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a byte matrix to a binary value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def text_column(calls: np.ndarray) -> pa.Array:
    """Format each variant's calls as a string of 0, 1 and 2, with a dot for missing calls."""
    characters = calls + np.uint8(ord("0"))
    characters[calls == MISSING] = ord(".")
    return matrix_to_binary(characters).cast(pa.string())
