"""A variant table with its selected samples, and the scan operations on it.

Genotypes stay variant-major: one row per variant, with all samples' calls in one column, either
packed (``bed_record``) or as a list (``calls``). They are never exploded to a row per call. Spark
filters, prunes and partitions the rows, and each task decodes its partition in small numpy blocks,
so selecting samples and computing per-variant metrics needs no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.batches import Batches, Columns, map_partitions
from cohortloom.functions.calls import (
    BED,
    matrix_to_binary,
    decode_call_matrix,
    count_calls,
    genotype_column,
)
from cohortloom.functions.expressions import IS_AUTOSOME, named
from cohortloom.functions.tracks import TRACKS, track_columns, variants_per_batch
from cohortloom.operators.samples import SampleAxis, Samples
from cohortloom.session import get_cpu_bound_partitions, get_task_slots

COUNTS_SCHEMA = "n0 bigint, n1 bigint, n2 bigint, n_missing bigint"

_REGION_SIZE_BASES = 250_000


class VariantFilter(NamedTuple):
    """A variant filter evaluated on the calls of the samples returned by ``load``.

    ``prepare`` runs once per task and returns a predicate that maps a call matrix to a row mask.
    """

    load: Callable[[], Samples]
    prepare: Callable[[Samples], Callable[[np.ndarray], np.ndarray]]


class Block(NamedTuple):
    """Consecutive variants from one partition, with their calls for the selected samples."""

    variants: pa.RecordBatch
    calls: np.ndarray

    def values(self, name: str) -> np.ndarray:
        return self.variants[name].to_numpy(zero_copy_only=False)

    def take(self, indices: np.ndarray) -> "Block":
        return Block(self.variants.take(indices), self.calls[indices])

    def emit(self, indices: np.ndarray | None = None, **metrics: Any) -> Columns:
        """Build output rows from the variant columns (at ``indices``, if given) and ``metrics``."""
        variants = self.variants if indices is None else self.variants.take(indices)
        return dict(zip(variants.column_names, variants.columns, strict=True)) | metrics


def group_sorted_blocks(
    blocks: Iterator[Block], key: str
) -> Iterator[tuple[Any, Iterator[Block]]]:
    """Group blocks that are already sorted by the ``key`` column into one group per value."""

    def split_by_key() -> Iterator[tuple[Any, Block]]:
        for block in blocks:
            values = block.values(key)
            for value in dict.fromkeys(values.tolist()):
                yield value, block.take(np.flatnonzero(values == value))

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


@dataclass(frozen=True)
class Genotypes:
    """A variant table and sample selection. ``screen``, if set, filters variants in each scan."""

    variants: DataFrame
    axis: SampleAxis
    screen: VariantFilter | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Genotypes":
        return replace(self, variants=func(self.variants))

    def where(self, condition: str | Column) -> "Genotypes":
        return replace(self, variants=self.variants.where(condition))

    def at(self, axis: SampleAxis) -> "Genotypes":
        """Return the same variants with a different selection from the same sample sheet."""
        return replace(self, axis=axis)

    def autosomes(self) -> "Genotypes":
        return self.where(IS_AUTOSOME)

    def scan(
        self,
        func: Callable[[Iterator[Block], Samples], Iterable[Columns]],
        schema: str,
        keep: Sequence[str] = (),
        using: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to the blocks of each partition.

        Blocks contain the variant columns in ``keep`` and ``using``. The result has the ``keep``
        columns, which ``Block.emit`` populates, followed by the columns in ``schema``.
        """
        dtypes = dict(self.variants.dtypes)
        column = genotype_column(self.variants.columns)
        load = self.axis.load
        width = self.axis.width
        variant_filter = self.screen

        def scan_partition(batches: Batches) -> Iterable[Columns]:
            samples = load()
            blocks = _decoded(batches, column, width)
            if variant_filter:
                return func(
                    _filter_blocks(
                        blocks, samples, variant_filter, variant_filter.load is load
                    ),
                    samples,
                )
            return func(
                (Block(rows, samples.select(calls)) for rows, calls in blocks), samples
            )

        output_schema = ", ".join(
            [*(f"{name} {dtypes[name]}" for name in keep), schema]
        )
        return map_partitions(
            self.variants.select(*keep, *using, column), scan_partition, output_schema
        )

    def per_variant(
        self, func: Callable[[np.ndarray], Columns], schema: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return one row per variant, with the columns ``func`` computes from a call matrix."""

        def compute_metrics(
            blocks: Iterator[Block], samples: Samples
        ) -> Iterator[Columns]:
            return (block.emit(**func(block.calls)) for block in blocks)

        return self.scan(compute_metrics, schema, keep)

    def per_sample(
        self,
        func: Callable[[Block, Samples], Columns],
        using: Sequence[str] = (),
        **dtypes: str,
    ) -> DataFrame:
        """Return one row per selected ``iid``, with the output of ``func`` summed over all blocks.

        Each task pre-aggregates its blocks, so only one row per task and sample is shuffled.
        """

        def sum_partition(
            blocks: Iterator[Block], samples: Samples
        ) -> Iterator[Columns]:
            totals: dict[str, np.ndarray] = {}
            for block in blocks:
                for name, partial_sum in func(block, samples).items():
                    totals[name] = totals.get(name, 0) + partial_sum
            if totals:
                yield {"iid": samples["iid"], **totals}

        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in {"iid": "bigint", **dtypes}.items()
        )
        zeros = self.axis.selected.selectExpr(
            "iid", *(f"0 AS {name}" for name in dtypes)
        )
        return (
            self.in_long_tasks()
            .scan(sum_partition, schema, using=using)
            .union(zeros)
            .groupBy("iid")
            .agg(*named(**{name: f"sum({name})" for name in dtypes}))
        )

    def in_long_tasks(self) -> "Genotypes":
        """Coalesce input partitions, for scans in which every task emits per-sample output."""
        n_partitions = 4 * get_cpu_bound_partitions(self.variants.sparkSession)
        return replace(self, variants=self.variants.coalesce(n_partitions))

    def in_enough_tasks(self) -> "Genotypes":
        """Repartition by genomic region if there are too few partitions for an expensive scan."""
        slots = get_task_slots(self.variants.sparkSession)
        if 2 * self.variants.rdd.getNumPartitions() >= slots:
            return self
        region = F.expr(f"pos DIV {_REGION_SIZE_BASES}")
        return replace(self, variants=self.variants.repartition(slots, "chr", region))

    def counts(self, keep: Sequence[str] = ("variant_no",)) -> DataFrame:
        """Return ``keep`` and the call counts over the selected samples: n0, n1, n2, n_missing."""
        return self.per_variant(
            lambda calls: count_calls(calls)._asdict(), COUNTS_SCHEMA, keep
        )

    def packed(self, keep: Sequence[str]) -> DataFrame:
        """Return ``keep`` and ``bed_record``, subsetting calls and tracks to selected samples."""
        width = self.axis.width
        tracks = {name: TRACKS[name] for name in track_columns(keep)}

        def pack_blocks(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
            for block in blocks:
                subset_tracks = {
                    name: track.column(
                        samples.select(track.matrix(block.variants[name], width))
                    )
                    for name, track in tracks.items()
                }
                yield block.emit(
                    bed_record=matrix_to_binary(BED.pack(block.calls)), **subset_tracks
                )

        return self.scan(pack_blocks, "bed_record binary", keep)


def _decoded(batches: Batches, column: str, width: int) -> Iterator[Block]:
    """Decode batches into blocks containing the calls of all ``width`` samples."""
    for batch in batches:
        block_size = variants_per_batch(batch.column_names, width)
        for start in range(0, batch.num_rows, block_size):
            rows = batch.slice(start, block_size)
            yield Block(
                rows.drop_columns([column]), decode_call_matrix(rows[column], width)
            )


def _filter_blocks(
    blocks: Iterator[Block],
    samples: Samples,
    variant_filter: VariantFilter,
    same_samples: bool,
) -> Iterator[Block]:
    """Subset full-width blocks to ``samples`` and to the variants that pass ``variant_filter``."""
    filter_samples = samples if same_samples else variant_filter.load()
    predicate = variant_filter.prepare(filter_samples)
    for rows, calls in blocks:
        selected = samples.select(calls)
        mask = predicate(selected if same_samples else filter_samples.select(calls))
        yield Block(rows, selected).take(np.flatnonzero(mask))
