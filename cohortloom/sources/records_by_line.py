"""Match the lines of a variant file to the records of its binary genotype file by position."""

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Batches, Columns, map_partitions, slice_batches
from cohortloom.functions.calls import variants_per_block, record_size
from cohortloom.functions.tracks import variants_per_batch
from cohortloom.session import get_task_slots
from cohortloom.sources.schemas import ddl

TASK_BYTES = 256 << 20

# Runs of consecutive lines are hash-partitioned, so each task needs enough of them to avoid skew.
_RUNS_PER_TASK = 16


class GenotypeTables(NamedTuple):
    """A variant table with packed calls, and the sample table that defines their order."""

    variants: DataFrame
    samples: DataFrame


def attach_records(
    lines: DataFrame,
    read_records: Callable[[int, np.ndarray], Columns],
    columns: Mapping[str, str],
    n_variants: int,
    n_samples: int,
) -> DataFrame:
    """Replace ``file_no`` and ``line_no`` with the ``columns`` of the record at that position.

    ``read_records(file_no, line_numbers)`` runs on the executors. Only the short text lines are
    shuffled, grouped into runs of consecutive lines; each task reads its calls directly from the
    file. Runs are read one batch at a time, so memory use does not grow with file size.
    """
    record_bytes = max(record_size(n_samples), 1)
    n_tasks = max(
        math.ceil(n_variants * record_bytes / TASK_BYTES),
        get_task_slots(lines.sparkSession),
    )
    lines_per_run = min(
        4 * variants_per_block(n_samples), n_variants // (_RUNS_PER_TASK * n_tasks) + 1
    )
    metadata_columns = {
        name: dtype
        for name, dtype in lines.dtypes
        if name not in ("file_no", "line_no")
    }
    batch_size = variants_per_batch(columns, n_samples)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, batch_size):
            file_no, run, line_no = (
                batch[name].to_numpy() for name in ("file_no", "run", "line_no")
            )
            boundaries = (
                np.flatnonzero((np.diff(file_no) != 0) | (np.diff(run) != 0)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                metadata = {name: batch[name][start:stop] for name in metadata_columns}
                yield metadata | read_records(int(file_no[start]), line_no[start:stop])

    partitioned_df = (
        lines.selectExpr("*", f"line_no DIV {lines_per_run} AS run")
        .repartition(n_tasks, "file_no", "run")
        .sortWithinPartitions("file_no", "line_no")
    )
    return map_partitions(
        partitioned_df, read_partition, ddl({**metadata_columns, **columns})
    )
