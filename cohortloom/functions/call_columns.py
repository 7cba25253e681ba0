"""Column functions for packed or unpacked genotypes with ``n_samples`` calls per variant."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.functions.calls import (
    binary_to_matrix,
    variants_per_block,
    decode_call_matrix,
    count_packed,
    text_column,
)


def map_calls(
    column: str,
    n_samples: int,
    func: Callable[[np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``func`` to call matrices of bounded size. It must return one value per variant."""
    block_size = variants_per_block(n_samples)

    @F.arrow_udf(result_type)
    def map_calls_udf(records: pa.Array) -> pa.Array:
        blocks = (
            records.slice(start, block_size)
            for start in range(0, max(len(records), 1), block_size)
        )
        return pa.concat_arrays(
            [func(decode_call_matrix(block, n_samples)) for block in blocks]
        )

    return map_calls_udf(column)


def format_calls(column: str, n_samples: int) -> Column:
    """Format calls as a string with one character per sample: 0, 1, 2, or a dot if missing."""
    return map_calls(column, n_samples, text_column, "string")


def call_totals(column: str, n_samples: int) -> Column:
    """Return a struct of ``n_missing`` and ``copies`` for each packed record.

    ``n_missing`` counts the missing calls and ``copies`` sums the non-missing calls.
    """

    @F.arrow_udf("n_missing bigint, copies bigint")
    def call_totals_udf(records: pa.Array) -> pa.Array:
        counts = count_packed(binary_to_matrix(records), n_samples)
        fields = {"n_missing": counts.n_missing, "copies": counts.copies}
        return pa.record_batch(fields).to_struct_array()

    return call_totals_udf(column)
