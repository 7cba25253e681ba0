"""Normal distribution tail probabilities, for which Spark has no built-in function."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300


def two_sided_p(z: np.ndarray) -> np.ndarray:
    """Return two-sided p-values for z-scores, floored at ``MIN_P_VALUE``. NaN is preserved."""
    scaled = (np.abs(z) / math.sqrt(2)).tolist()
    return np.maximum(
        np.fromiter(map(math.erfc, scaled), float, len(scaled)), MIN_P_VALUE
    )


def two_sided_p_column(z: Column) -> Column:
    """Apply ``two_sided_p`` to a column, preserving nulls."""

    @F.arrow_udf("double")
    def two_sided_p_udf(values: pa.Array) -> pa.Array:
        p = two_sided_p(values.to_numpy(zero_copy_only=False))
        return pa.array(p, mask=np.isnan(p))

    return two_sided_p_udf(z)
