"""Key salting for data skew that Spark does not handle automatically.

Spark splits skewed join partitions by input size. That misses many-to-many joins, where the skew
is in the output, and does not apply at all when one side is an aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.expressions import named
from cohortloom.operators.broadcasting import (
    broadcast_if_small,
    materialise_and_check_size,
)
from cohortloom.session import get_cpu_bound_partitions, get_shuffle_partitions

SLICE_ROWS = 2048


def build_salt_column(df: DataFrame, salt_by: str) -> Column:
    """Hash the ``salt_by`` column into a salt that spreads a key across all shuffle partitions."""
    return F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    This is a skew-safe equivalent of a window over ``keys``, which must not be null. Aggregates are
    combined map-side and joined back on the keys plus a salt hashed from the ``salt_by`` column.
    """
    salted = df.withColumn("_salt", build_salt_column(df, salt_by))
    groups = salted.groupBy(*keys).agg(
        *named(**aggregates, _salts="collect_set(_salt)")
    )
    replicated = groups.where(having).selectExpr(
        *keys, *aggregates, "explode(_salts) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


class SkewAwareLookup:
    """A lookup table with one row per ``key``, for joins with data that may be skewed on that key.

    The table is broadcast if it is small. Otherwise hot keys are detected by row count, and rows
    with a hot or null key are salted across all shuffle partitions.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        self.key = key
        self.table, self.small = materialise_and_check_size(table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        key = self.key
        n_partitions = get_shuffle_partitions(df.sparkSession)
        if self.small:
            return df.join(F.broadcast(self.table), key, how)
        # A hot key has more than half an average partition's rows, so there can only be a few.
        hot_counts = (
            df.groupBy(key)
            .count()
            .where(F.col("count") > df.count() / (2 * n_partitions))
        )
        hot_keys = broadcast_if_small(
            hot_counts.select(key, F.lit(n_partitions).alias("_n_slices"))
        )
        n_salts = f"IF({key} IS NULL, {n_partitions}, coalesce(_n_slices, 1))"
        salted = df.join(hot_keys, key, "left").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({', '.join(df.columns)}), {n_salts})) AS _slice",
        )
        replicated = self.table.join(hot_keys, key, "left").selectExpr(
            *self.table.columns, f"explode(sequence(0, {n_salts} - 1)) AS _slice"
        )
        return salted.join(replicated, [key, "_slice"], how).drop("_slice")


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Inner join with two-sided salting, spreading keys that are hot on either side across tasks.

    The salt is a hash of the whole row, so rows should be distinct.
    """
    keys = list(keys)
    all_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    hot_keys = broadcast_if_small(
        all_keys.groupBy(*keys)
        .agg(
            *named(
                _n_left=f"ceil(count_if(is_left) / {slice_rows})",
                _n_right=f"ceil(count_if(NOT is_left) / {slice_rows})",
            )
        )
        .where("_n_left * _n_right > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)

    join_keys = [*keys, "_left", "_right"]

    def add_salts(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        hash_columns = ", ".join(df.columns)
        return (
            df.join(hot_keys, keys, "left")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64({hash_columns}), coalesce(_n{salt_column}, 1)) AS {salt_column}",
                f"explode(sequence(0, coalesce(_n{other_salt_column}, 1) - 1)) AS {other_salt_column}",
            )
            .repartition(get_cpu_bound_partitions(left.sparkSession), *join_keys)
        )

    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")
