"""Helpers that broadcast or collect a DataFrame only if its measured size is within a limit."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cohortloom.session import (
    checkpoint,
    remove_at_exit,
    new_scratch_folder,
    materialize_to_parquet,
)
from cohortloom.sources import files

BROADCAST_BYTES = 128 << 20

# Maximum number of rows to inline in the query plan; more would slow down planning.
INLINE_ROWS = 10_000

# Per-row hash table overhead, in bytes.
_ROW_OVERHEAD = 64


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether ``frame`` is small enough to broadcast, without collecting its rows.

    This scans the DataFrame on the executors, so it should already be materialised.
    """
    return frame.agg(_total_bytes(frame)).first()[0] <= BROADCAST_BYTES


def materialise_and_check_size(frame: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise ``frame`` to shared storage and check the broadcast limit in the same pass."""
    metrics = Observation()
    table = materialize_to_parquet(
        frame.observe(metrics, _total_bytes(frame).alias("n_bytes")), "measured"
    )
    return table, metrics.get["n_bytes"] <= BROADCAST_BYTES


def with_join_hint(frame: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialised ``frame`` is small, else a sort-merge join."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame.hint("merge")


def _total_bytes(frame: DataFrame) -> Column:
    return F.coalesce(F.sum(_row_bytes(frame) + _ROW_OVERHEAD), F.lit(0))


def _row_bytes(frame: DataFrame) -> Column:
    return F.expr(
        " + ".join(_value_bytes(f"`{f.name}`", f.dataType) for f in frame.schema)
    )


def _value_bytes(value: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            size_expr = f"octet_length({value})"
        case ArrayType():
            item_size = _value_bytes("item", kind.elementType)
            size_expr = f"aggregate({value}, 0L, (total, item) -> total + {item_size})"
        case StructType():
            size_expr = " + ".join(
                _value_bytes(f"{value}.`{f.name}`", f.dataType) for f in kind
            )
        case _:
            return "8L"
    return f"8L + coalesce({size_expr}, 0)"


def collect_if_small(frame: DataFrame, row_bytes: int = 64) -> pa.Table | None:
    """Collect ``frame`` to the driver as an Arrow table, or return None if it is too large.

    ``row_bytes`` is the expected row size and determines how many rows may be fetched. Rows over
    twice that size are replaced with nulls, so the total bytes fetched are bounded in advance.
    """
    max_rows = BROADCAST_BYTES // row_bytes
    fits = _row_bytes(frame) <= 2 * row_bytes
    masked = (F.when(fits, F.col(name)).alias(name) for name in frame.columns)
    rows = (
        frame.select(*masked, F.when(fits, True).alias("_fits"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if (
        rows["_fits"].null_count
        or rows.num_rows > max_rows
        or rows.nbytes > BROADCAST_BYTES
    ):
        return None
    return rows.drop_columns("_fits")


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` and add a broadcast hint if its measured size is within the limit.

    Spark cannot estimate the size of a join or an aggregate. Without a hint it would shuffle the
    large side of the next join before detecting that this side is small. A materialised DataFrame
    gets its own shuffle before the join, which Spark needs to split the other side's skewed keys.
    """
    table, is_small = materialise_and_check_size(frame)
    return F.broadcast(table) if is_small else table


def prepare_for_join(frame: DataFrame, rows: pa.Table | None) -> DataFrame:
    """Broadcast the ``rows`` from ``collect_if_small``, or checkpoint ``frame`` if given None."""
    if rows is None:
        return checkpoint(frame)
    return F.broadcast(arrow_to_dataframe(rows, like=frame))


def arrow_to_dataframe(rows: pa.Table, like: DataFrame) -> DataFrame:
    """Convert rows collected from ``like`` back to a DataFrame to avoid recomputing them."""
    spark = like.sparkSession
    if rows.num_rows <= INLINE_ROWS:
        return spark.createDataFrame(rows, like.schema)
    folder = new_scratch_folder(spark, "measured")
    with files.publishing(f"{folder}/rows.parquet") as stream:
        pq.write_table(rows, stream)
    remove_at_exit(spark, folder)
    return spark.read.schema(like.schema).parquet(folder)
