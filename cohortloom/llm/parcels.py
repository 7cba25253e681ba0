"""Encode groups of integer rows as compact binary values (parcels) to reduce shuffle size.

A parcel's header stores its row count, plus a base value and byte width for each column. The first
column is delta encoded, which is compact when it is sorted in ascending order. The other columns
use frame-of-reference encoding. Values are split into byte planes so that zero bytes compress well.

Encoding and decoding are vectorized across all parcels in a call. As the corpus grows, each block
has more shuffle destinations with fewer rows each, so any per-parcel Python overhead would
effectively become per-row overhead.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.functions.runs import from_binary, concat_ranges, to_binary


def pack_parcels(offsets: np.ndarray, *columns: np.ndarray) -> pa.Array:
    """Encode one parcel per row range delimited by ``offsets``, which must be strictly increasing."""
    headers = np.zeros(len(offsets) - 1, _header_dtype(len(columns)))
    byte_planes = []
    headers["n_rows"] = np.diff(offsets)
    for i, column in enumerate(columns if len(headers) else ()):
        values = column.astype("<u8")
        if i == 0:
            headers["base"][:, i] = values[offsets[:-1]]
            values[1:] = np.diff(values)
            values[offsets[:-1]] = 0
        else:
            headers["base"][:, i] = min_value = values[column.argmin()]
            values -= min_value
        headers["width"][:, i] = width = -(-int(values.max()).bit_length() // 8)
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        byte_planes += [
            to_binary(value_bytes[:, byte_idx], offsets) for byte_idx in range(width)
        ]
    header_bytes = to_binary(headers.view(np.uint8).reshape(-1, headers.itemsize))
    return pc.binary_join_element_wise(
        header_bytes, *byte_planes, pa.scalar(b"", header_bytes.type)
    )


def unpack_parcels(parcels: pa.Array, n_columns: int) -> list[np.ndarray]:
    """Decode all parcels into int64 columns, preserving row order."""
    (buffer, offsets), header_dtype = from_binary(parcels), _header_dtype(n_columns)
    headers = buffer[offsets[:-1, None] + np.arange(header_dtype.itemsize)].view(
        header_dtype
    )[:, 0]
    row_counts = headers["n_rows"].astype(np.int64)
    positions = concat_ranges(offsets[:-1] + header_dtype.itemsize, row_counts)
    columns = []
    strides = np.repeat(row_counts, row_counts)
    for i, (bases, widths) in enumerate(
        zip(headers["base"].T, headers["width"].T, strict=True)
    ):
        value_bytes = np.zeros((len(positions), 8), np.uint8)
        widths = np.repeat(widths, row_counts)
        for byte_idx in range(widths.max(initial=0)):
            has_byte = widths > byte_idx
            value_bytes[:, byte_idx] = buffer.take(positions, mode="clip") * has_byte
            np.add(positions, strides, out=positions, where=has_byte)
        values = value_bytes.view("<u8")[:, 0]
        if i == 0:
            values = np.cumsum(values)
            bases = bases - values[np.cumsum(row_counts) - row_counts]
        columns.append((values + np.repeat(bases, row_counts)).view(np.int64))
    return columns


def _header_dtype(n_columns: int) -> np.dtype:
    shape = (n_columns,)
    return np.dtype([("n_rows", "<u4"), ("base", "<u8", shape), ("width", "u1", shape)])
