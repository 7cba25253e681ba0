"""Single-file output for tools that cannot read a folder of part files."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from cohortloom.functions.batches import Batches, Columns, map_partitions, iter_rows
from cohortloom.sources import files

_PART_SCHEMA = (
    "target bigint, partition int, name string, n_rows bigint, n_bytes bigint"
)


class _CopyTask(NamedTuple):
    """A copy of one part to ``offset``, or of the header and all parts if ``offset`` is None."""

    draft: str
    offset: int | None
    header: bytes
    parts: list[str]


def write_files(headers: Mapping[str, bytes], *sections: DataFrame) -> list[int]:
    """Write a single file for each path in ``headers`` and return the row count of each.

    Each section has the columns ``file_no`` (an index into ``headers``) and ``data``. A file holds
    its header followed by its data from each section, preserving section and row order. Part files
    are named by task attempt, so failed or retried tasks are safe. A second job concatenates the
    parts from the attempts that Spark accepted. All paths must be on the same file system, and
    each file is committed atomically.
    """
    paths = [files.qualified(path) for path in headers]
    tagged_sections = (
        section.selectExpr(
            f"file_no * {len(sections)}L + {section_no} AS target",
            "binary(data) AS data",
        )
        for section_no, section in enumerate(sections)
    )
    combined_df = reduce(DataFrame.union, tagged_sections)
    parts_by_file: list[list[Row]] = [[] for _ in paths]
    with files.staging_folder(beside=paths[0]) as staging:
        parts_df = map_partitions(
            combined_df, partial(_write_parts, staging), _PART_SCHEMA
        )
        for part in sorted(parts_df.collect()):
            parts_by_file[part.target // len(sections)].append(part)
        temp_paths = [f"{staging}/whole-{file_no}" for file_no in range(len(paths))]
        file_specs = zip(temp_paths, headers.values(), parts_by_file, strict=True)
        _run_copies(
            combined_df.sparkSession,
            [task for spec in file_specs for task in _plan_copies(*spec)],
        )
        for temp_path, path in zip(temp_paths, paths, strict=True):
            files.commit_file(temp_path, path)
    return [sum(part.n_rows for part in parts) for parts in parts_by_file]


def _write_parts(staging: str, batches: Batches) -> Iterator[Columns]:
    if files.mounted_path(staging) and not files.exists(staging):
        raise FileNotFoundError(
            f"{staging} is not on a file system that all executors share"
        )
    context = TaskContext.get()
    parts = {}
    streams = {}
    with ExitStack() as stack:
        for batch in batches:
            targets = batch["target"].to_numpy()
            for target in np.unique(targets).tolist():
                if target not in parts:
                    part_path = f"{staging}/{target}-{context.taskAttemptId()}"
                    parts[target] = {
                        "target": target,
                        "name": part_path,
                        "n_rows": 0,
                        "n_bytes": 0,
                    }
                    streams[target] = stack.enter_context(files.open_output(part_path))
                data = batch["data"].filter(targets == target)
                parts[target]["n_rows"] += len(data)
                parts[target]["n_bytes"] += streams[target].write(
                    _concat_binary_values(data)
                )
    yield from (part | {"partition": context.partitionId()} for part in parts.values())


def _concat_binary_values(data: pa.Array) -> pa.Buffer:
    if data.null_count:
        raise ValueError("a row to be written has no data")
    data = data.cast(pa.large_binary())
    _, offsets, content = data.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [data.offset, data.offset + len(data)]
    ]
    return content[int(start) : int(stop)]


def _plan_copies(temp_path: str, header: bytes, parts: list[Row]) -> list[_CopyTask]:
    """Plan the copy tasks. On a mounted file system, write the header and plan one task per part.

    Remote stores do not support writes at an offset, so one task streams all parts of the file.
    """
    if not files.mounted_path(temp_path):
        return [_CopyTask(temp_path, None, header, [part.name for part in parts])]
    with files.open_output(temp_path) as stream:
        stream.write(header)
    offsets = accumulate((part.n_bytes for part in parts), initial=len(header))
    return [_CopyTask(temp_path, next(offsets), b"", [part.name]) for part in parts]


def _run_copies(spark: SparkSession, copies: Sequence[_CopyTask]) -> None:
    def process_partition(batches: Batches) -> Iterator[Columns]:
        for row in iter_rows(batches):
            _execute_copy(_CopyTask(**row))
        yield {"done": True}

    if copies:
        task_table = pa.Table.from_pylist([task._asdict() for task in copies])
        schema = "draft string, offset bigint, header binary, parts array<string>"
        map_partitions(
            spark.createDataFrame(task_table, schema), process_partition, "done boolean"
        ).collect()


def _execute_copy(task: _CopyTask) -> None:
    if task.offset is None:
        with files.publishing(task.draft) as stream:
            stream.write(task.header)
            for part in task.parts:
                files.append_file(part, stream)
        return
    with open(files.mounted_path(task.draft), "r+b") as target:
        target.seek(task.offset)
        files.append_file(*task.parts, target)
        target.flush()
        os.fsync(target.fileno())
