"""Helpers for building Arrow batches from NumPy columns and processing them in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.functions.runs import run_starts

# Task output keyed by column name. Each value is a sequence, or a scalar repeated for every row.
Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to an iterator over the non-empty Arrow batches of each partition."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group ``df`` by ``keys`` and call ``func`` with each group's key and Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Batches:
        for columns in func(tuple(part.as_py() for part in key), batches):
            yield to_record_batch(columns, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, repeating scalars for every row and converting NaN to null."""
    lengths = (len(values) for values in columns.values() if _is_column(values))
    n_rows = next(lengths, 1)
    arrays = [_to_array(columns[field.name], field.type, n_rows) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield each row as a dict. Intended for a few large rows, such as matrix blocks."""
    for batch in batches:
        yield from batch.to_pylist()


def batch_rows(rows: Iterator[dict[str, Any]], batch_size: int) -> Iterator[Columns]:
    """Group rows into columnar batches of up to ``batch_size``; the inverse of ``iter_rows``."""
    for chunk in batched(rows, batch_size):
        yield {name: [row[name] for row in chunk] for name in chunk[0]}


def slice_batches(batches: Batches, max_rows: int) -> Batches:
    """Split batches into slices of at most ``max_rows`` rows."""
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
        )


def iter_sorted_groups(batches: Batches, key_col: str) -> Iterator[tuple[int, Batches]]:
    """Yield ``(key, batches)`` per group. Rows must be sorted by the integer column ``key_col``."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, stop in pairwise([*np.flatnonzero(run_starts(keys)), len(keys)]):
                yield int(keys[start]), batch[start:stop]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _is_column(values: Any) -> bool:
    return isinstance(values, np.ndarray | pa.Array | list)


def _to_array(values: Any, data_type: pa.DataType, n_rows: int) -> pa.Array:
    if not _is_column(values):
        return pa.repeat(pa.scalar(values, data_type), n_rows)
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    return pa.array(values, data_type, from_pandas=True)
