"""Consecutive row numbers without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.session import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def add_row_number_by_bucket(
    df: DataFrame,
    output_col: str,
    bucket: str,
    order: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add a zero-based row number per ``within`` group, ordered by ``bucket`` and then ``order``.

    ``bucket`` is a SQL expression that splits a group into buckets small enough for one task to
    sort. Each bucket is numbered independently and offset by the sizes of the preceding buckets.
    """
    keys = [*within, "_bucket"]
    bucketed = df.withColumn("_bucket", F.expr(bucket))
    running_total = F.sum("count").over(Window.partitionBy(*within).orderBy("_bucket"))
    sizes = bucketed.groupBy(*keys).count()
    offsets = sizes.select(*keys, (running_total - F.col("count")).alias("_start"))
    row_in_bucket = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        bucketed.withColumn("_place", row_in_bucket)
        .join(offsets, keys)
        .select(*df.columns, F.expr(f"_start + _place - 1 AS {output_col}"))
    )


def sort_and_add_row_number(
    df: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Sort and number ``df`` by the unique key ``order``, whose distribution may be unknown."""
    return add_row_number(df.orderBy(*order), output_col)


def add_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number to a sorted DataFrame as ``output_col``.

    The rows are checkpointed because range partition boundaries are sampled and would differ
    between evaluations.
    """
    indexed = checkpoint(
        df.selectExpr(
            "*",
            "spark_partition_id() AS _bucket",
            f"monotonically_increasing_id() % {1 << _ROW_BITS} AS _place",
        )
    )
    sizes = dict(indexed.groupBy("_bucket").count().collect())
    offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    row_number = F.lit(offsets)[F.col("_bucket")] + F.col("_place")
    return indexed.select(*df.columns, row_number.alias(output_col))
