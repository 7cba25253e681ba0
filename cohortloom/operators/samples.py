"""The sample axis of a genotype set, which selects the call matrix columns that a job processes."""

from collections import Counter
from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cohortloom.errors import InputError
from cohortloom.functions.expressions import union_by_name
from cohortloom.operators.broadcasting import arrow_to_dataframe, collect_if_small
from cohortloom.operators.numbering import add_row_number_by_bucket
from cohortloom.session import remove_at_exit, new_scratch_folder
from cohortloom.sources import files
from cohortloom.sources.parquet import write_table

DEFAULT_GROUP = "all"

_SAMPLES_PER_BUCKET = 1 << 16


class Samples:
    """A task's view of the selected samples, in the column order of its call matrices.

    Columns are sorted by group and then by sample_idx, so each group is a contiguous slice.
    """

    def __init__(self, read_columns: Callable[[list[str]], pa.Table]) -> None:
        self._read = read_columns
        self._attributes: dict[str, np.ndarray] = {}
        sheet = read_columns(["group", "sample_idx"])
        order = pc.sort_indices(
            sheet, [("group", "ascending"), ("sample_idx", "ascending")]
        )
        self._rows = order[: len(order) - sheet["group"].null_count]
        self.positions = sheet["sample_idx"].take(self._rows).to_numpy()

    def __len__(self) -> int:
        return len(self.positions)

    def __getitem__(self, name: str) -> np.ndarray:
        """Return and cache an attribute of the selected samples; numeric nulls become NaN."""
        if name not in self._attributes:
            self._attributes[name] = self.column(name).to_numpy(zero_copy_only=False)
        return self._attributes[name]

    def select(self, calls: np.ndarray) -> np.ndarray:
        """Select these samples' columns from a full-width call matrix."""
        return np.take(calls, self.positions, axis=1)

    def column(self, name: str) -> pa.Array:
        """Read an attribute without caching it; use this for wide columns."""
        return self._read([name])[name].take(self._rows).combine_chunks()

    @cached_property
    def groups(self) -> dict[str, slice]:
        runs = pc.run_end_encode(self.column("group"))
        ends = runs.run_ends.to_pylist()
        return dict(
            zip(runs.values.to_pylist(), map(slice, [0, *ends], ends), strict=True)
        )


class SampleAxis:
    """A sample sheet joined with a selection and distributed to every task.

    ``selection`` has ``iid``, any attributes that tasks need and optionally ``group``; a sample may
    be in several groups. Without a selection every sample is kept. ``width`` counts the samples in
    a record, selected or not, and tasks call ``load`` to get their ``Samples``.

    The axis has one entry per call in a variant row, so its size is independent of the number of
    variants. It is broadcast if it passes a size check. Otherwise it is written to shared storage,
    from which each task reads only the columns it needs.
    """

    def __init__(
        self, sheet: DataFrame, selection: DataFrame | None = None, row_bytes: int = 64
    ) -> None:
        self.sheet = sheet
        entries = sheet.select("iid", "sample_idx")
        if selection is None:
            entries = entries.selectExpr("*", f"'{DEFAULT_GROUP}' AS group")
        else:
            if "group" not in selection.columns:
                selection = selection.selectExpr("*", f"'{DEFAULT_GROUP}' AS group")
            entries = entries.join(selection, "iid", "left")

        table = collect_if_small(entries, row_bytes)
        axis = (
            _materialize_axis(entries)
            if table is None
            else _broadcast_axis(entries, table)
        )
        self.load, self._entries = axis.load, axis.frame
        self.width = axis.n_ids
        self.group_sizes = axis.group_sizes
        if self.width and axis.places != (self.width, 0, self.width - 1):
            raise InputError(
                f"sample_idx must number the {self.width} distinct samples from 0"
            )

    def __len__(self) -> int:
        return sum(self.group_sizes.values())

    @cached_property
    def selected(self) -> DataFrame:
        """The selected samples: iid, sample_idx, group and the selection's attributes."""
        return self._entries().where("group IS NOT NULL")

    def kept_sheet(self) -> DataFrame:
        """Filter the sample sheet to the selected samples, using the person id as the family id."""
        return _filter_sample_sheet(self.sheet, self.selected)


class _DistributedAxis(NamedTuple):
    """Task-side and DataFrame accessors for a sample axis.

    ``places`` holds the distinct count, minimum and maximum of sample_idx.
    """

    load: Callable[[], Samples]
    frame: Callable[[], DataFrame]
    group_sizes: dict[str, int]
    n_ids: int
    places: tuple


def _broadcast_axis(entries: DataFrame, table: pa.Table) -> _DistributedAxis:
    broadcast = entries.sparkSession.sparkContext.broadcast(table)
    indices = table["sample_idx"]
    return _DistributedAxis(
        load=lambda: Samples(broadcast.value.select),
        frame=lambda: arrow_to_dataframe(table, like=entries),
        group_sizes=dict(Counter(table["group"].drop_null().to_pylist())),
        n_ids=len(table["iid"].unique()),
        places=(
            len(indices.unique()),
            pc.min(indices).as_py(),
            pc.max(indices).as_py(),
        ),
    )


def _materialize_axis(entries: DataFrame) -> _DistributedAxis:
    path = new_scratch_folder(entries.sparkSession, "samples")
    stored = write_table(entries, path)
    remove_at_exit(entries.sparkSession, path)
    index_stats = stored.selectExpr(
        "count(DISTINCT sample_idx)", "min(sample_idx)", "max(sample_idx)"
    )
    return _DistributedAxis(
        load=lambda: Samples(partial(read_in_task, path)),
        frame=lambda: stored,
        group_sizes=dict(
            stored.where("group IS NOT NULL").groupBy("group").count().collect()
        ),
        n_ids=stored.select("iid").distinct().count(),
        places=tuple(index_stats.first()),
    )


def read_in_task(path: str, columns: list[str]) -> pa.Table:
    """Read columns of a Parquet table from shared storage, in a deterministic row order."""
    filesystem, fs_path = files.locate(path)
    return pq.read_table(
        fs_path, columns=columns, filesystem=filesystem, use_threads=False
    )


def reindex_sample_sheets(sheets: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Filter sample sheets to ``ids`` and add ``new_idx``, the index into the filtered calls."""
    labelled = (
        sheet.selectExpr(f"'{name}' AS dataset", "*") for name, sheet in sheets.items()
    )
    filtered = _filter_sample_sheet(union_by_name(*labelled), ids)
    bucket = f"sample_idx DIV {_SAMPLES_PER_BUCKET}"
    return add_row_number_by_bucket(
        filtered, "new_idx", bucket, ["sample_idx"], ["dataset"]
    )


def _filter_sample_sheet(sheet: DataFrame, ids: DataFrame) -> DataFrame:
    filtered = sheet.drop("fid").join(ids.select("iid"), "iid", "left_semi")
    return filtered.selectExpr("*", "iid AS fid")
