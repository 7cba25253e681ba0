"""Phase and dosage, the two optional tracks that sequencing files store alongside hard calls.

In a variant table, each track is a binary column with one value per sample. The column is null for
variants where no sample has a value.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.functions.calls import (
    CallEncoding,
    matrix_to_binary,
    binary_to_matrix,
    variants_per_block,
)
from cohortloom.functions.runs import lengths_to_offsets

UNPHASED, REFERENCE_FIRST, ALTERNATE_FIRST = range(3)
# Dosages range from 0 to 32,768, which represents two non-reference copies.
NO_DOSAGE = 0xFFFF

_TWO_BIT_ENCODING = CallEncoding((0, 1, 2, 3))


class Track(NamedTuple):
    """Binary encoding and text formatting for a variant-by-sample matrix."""

    absent: np.generic
    pack: Callable[[np.ndarray], np.ndarray]
    unpack: Callable[[np.ndarray, int], np.ndarray]
    show: Callable[[np.ndarray], pa.Array]

    def empty(self, *shape: int) -> np.ndarray:
        return np.full(shape, self.absent)

    def column(self, values: np.ndarray) -> pa.Array:
        has_values = (values != self.absent).any(axis=1)
        row_indices = pa.array(np.cumsum(has_values) - 1, mask=~has_values)
        return matrix_to_binary(self.pack(values[has_values])).take(row_indices)

    def matrix(self, column: pa.Array, n_samples: int) -> np.ndarray:
        values = self.empty(len(column), n_samples)
        if column.null_count < len(column):
            has_values = column.is_valid().to_numpy(zero_copy_only=False)
            values[has_values] = self.unpack(
                binary_to_matrix(column.drop_null()), n_samples
            )
        return values

    def text(self, values: np.ndarray) -> pa.Array:
        """Format each variant's non-missing values as comma-separated ``sample:value`` pairs.

        For example, ``0:1|0,5:0|1`` or ``3:16384``. A variant with no values gives an empty string.
        """
        present = values != self.absent
        sample_indices = pa.array(np.nonzero(present)[1]).cast(pa.string())
        entries = pc.binary_join_element_wise(
            sample_indices, self.show(values[present]), ":"
        )
        entry_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(present.sum(axis=1)), entries
        )
        return pc.binary_join(entry_lists, ",")


PHASE = Track(
    np.uint8(UNPHASED),
    _TWO_BIT_ENCODING.pack,
    _TWO_BIT_ENCODING.unpack,
    show=lambda values: pa.array(["", "0|1", "1|0"]).take(values),
)
DOSAGE = Track(
    np.uint16(NO_DOSAGE),
    pack=lambda values: values.astype("<u2", order="C").view(np.uint8),
    unpack=lambda packed, n_samples: packed.view("<u2"),
    show=lambda values: pa.array(values).cast(pa.string()),
)
TRACKS = {"phase": PHASE, "dosage": DOSAGE}


def track_columns(columns: Collection[str]) -> list[str]:
    return [name for name in TRACKS if name in columns]


def variants_per_batch(columns: Collection[str], n_samples: int) -> int:
    """Return ``variants_per_block``, accounting for the calls plus any tracks in ``columns``."""
    bytes_per_call = 1 + sum(
        TRACKS[name].absent.itemsize for name in track_columns(columns)
    )
    return variants_per_block(bytes_per_call * n_samples)
