"""Phenome-wide association (PheWAS): test a few variants against every recorded condition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.batches import (
    Batches,
    Columns,
    iter_sorted_groups,
    map_partitions,
)
from cohortloom.functions.calls import (
    BED,
    MISSING,
    matrix_to_binary,
    binary_to_matrix,
    count_calls,
)
from cohortloom.functions.expressions import named, union_by_name
from cohortloom.functions.runs import run_offsets, segment_sums
from cohortloom.operators.association import trend_terms, with_trend_test
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.concepts import with_concept_lineage
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.salting import SkewAwareLookup
from cohortloom.operators.samples import Samples
from cohortloom.session import checkpoint, get_cpu_bound_partitions

TILE_SAMPLES = 4096
TILE_VARIANTS = 512


def run_phenome_scan(
    genotypes: Genotypes, conditions: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Run a trend test per variant and concept; cases have the concept or a listed descendant.

    The tests are stratified by sample group. They need the product of the call matrix and the
    sparse sample-by-concept matrix, which is computed in variant-by-sample tiles. This avoids
    materializing a row per variant, person and concept.
    """
    tiles = checkpoint(_build_call_tiles(genotypes))
    n_buckets = tiles.select("variant_no").distinct().count() // TILE_VARIANTS + 1
    strata = tiles.groupBy("variant_no", "group").agg(
        *named(n="sum(n)", sum_x="sum(sum_x)", sum_xx="sum(sum_xx)")
    )
    strata = strata.selectExpr(
        "*", "sum(n) OVER (PARTITION BY variant_no) AS n_samples"
    )

    bucket = f"pmod(xxhash64(variant_no), {n_buckets}) AS bundle"
    calls = tiles.selectExpr(
        "group", "block", bucket, "0 AS side", "variant_no", "calls"
    )
    affected = _get_affected_samples(
        conditions, hierarchy, genotypes.axis.selected
    ).selectExpr("*", f"explode(sequence(0L, {n_buckets - 1})) AS bundle", "1 AS side")
    tile_inputs = (
        union_by_name(calls, affected)
        .selectExpr("*", "xxhash64(group, block, bundle) AS tile")
        .repartition(get_cpu_bound_partitions(conditions.sparkSession), "tile")
        .sortWithinPartitions("tile", "side", "concept_id")
    )
    schema = "variant_no bigint, concept_id bigint, group string, sum_y bigint, sum_xy bigint"
    totals = (
        map_partitions(tile_inputs, _multiply_tiles, schema)
        .repartition("variant_no", "concept_id")
        .groupBy("variant_no", "concept_id", "group")
        .agg(*named(sum_y="sum(sum_y)", sum_xy="sum(sum_xy)"))
        .join(broadcast_if_small(strata), ["variant_no", "group"])
        .groupBy("variant_no", "concept_id", "n_samples")
        .agg(*named(n_affected="sum(sum_y)"), *trend_terms())
    )
    effect = "IF(chi2 = 0, 0, score / information) AS effect"
    return with_trend_test(totals).selectExpr(*totals.columns[:4], effect, "chi2", "p")


def _build_call_tiles(genotypes: Genotypes) -> DataFrame:
    """Return calls packed by offset, and their sums, per variant, group and sample block."""

    def split_into_tiles(
        blocks: Iterator[Block], samples: Samples
    ) -> Iterator[Columns]:
        block_nos, offsets = np.divmod(samples.positions, TILE_SAMPLES)
        for block in blocks:
            for group, members in samples.groups.items():
                for block_no in np.unique(block_nos[members]).tolist():
                    indices = members.start + np.flatnonzero(
                        block_nos[members] == block_no
                    )
                    calls = np.full((len(block.calls), TILE_SAMPLES), MISSING, np.uint8)
                    calls[:, offsets[indices]] = block.calls[:, indices]
                    counts = count_calls(calls)
                    yield block.emit(
                        group=group,
                        block=block_no,
                        calls=matrix_to_binary(BED.pack(calls)),
                        n=counts.n_called,
                        sum_x=counts.copies,
                        sum_xx=counts.n1 + 4 * counts.n2,
                    )

    schema = "group string, block bigint, calls binary, n bigint, sum_x bigint, sum_xx bigint"
    return genotypes.scan(split_into_tiles, schema, ["variant_no"])


def _get_affected_samples(
    conditions: DataFrame, hierarchy: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return distinct (group, block, place, concept_id) rows for each sample's concepts."""
    sample_lookup = samples.groupBy(*named(person_id="iid"), "sample_idx").agg(
        *named(groups="collect_list(group)")
    )
    records = conditions.where("concept_id IS NOT NULL").select(
        "source", "person_id", "concept_id"
    )
    sample_conditions = (
        SkewAwareLookup(sample_lookup, "person_id").join(records).distinct()
    )
    return (
        with_concept_lineage(sample_conditions, hierarchy)
        .groupBy("sample_idx", "groups")
        .agg(*named(concepts="array_distinct(flatten(collect_list(lineage)))"))
        .selectExpr("sample_idx", "concepts", "explode(groups) AS group")
        .selectExpr(
            "group",
            f"sample_idx DIV {TILE_SAMPLES} AS block",
            f"sample_idx % {TILE_SAMPLES} AS place",
            "explode(concepts) AS concept_id",
        )
    )


def _multiply_tiles(batches: Batches) -> Iterator[Columns]:
    """Compute concept sums per tile, buffering its calls (sorted first) and streaming its cases."""
    for _, rows in iter_sorted_groups(batches, "tile"):
        variants = None
        for side, side_batches in iter_sorted_groups(rows, "side"):
            if side == 0:
                variants = pa.concat_batches(list(side_batches))
            elif variants is not None:
                calls = BED.unpack(binary_to_matrix(variants["calls"]), TILE_SAMPLES)
                yield from (
                    _compute_concept_sums(variants, calls, batch)
                    for batch in side_batches
                )


def _compute_concept_sums(
    variants: pa.RecordBatch, calls: np.ndarray, affected: pa.RecordBatch
) -> Columns:
    concepts = affected["concept_id"].to_numpy()
    case_calls = calls[:, affected["place"].to_numpy()]
    offsets = run_offsets(concepts)
    sum_y = segment_sums((case_calls != MISSING).astype(np.int32), offsets)
    sum_xy = segment_sums((case_calls % MISSING).astype(np.int32), offsets)
    rows, segments = np.nonzero(sum_y)
    return {
        "variant_no": variants["variant_no"].take(rows),
        "concept_id": concepts[offsets[segments]],
        "group": variants["group"][0].as_py(),
        "sum_y": sum_y[rows, segments],
        "sum_xy": sum_xy[rows, segments],
    }
