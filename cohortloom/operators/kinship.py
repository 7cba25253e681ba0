"""Sample relatedness, using the KING-robust estimator of Manichaikul et al. (2010).

Over the variants called in both samples, kinship is (both_het - 2 * opposite) / het_sum. The terms
count shared heterozygous calls, opposite homozygous calls, and the pair's total heterozygous calls.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import batched, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import (
    Batches,
    Columns,
    iter_sorted_groups,
    map_partitions,
    iter_rows,
)
from cohortloom.functions.calls import BED, variants_per_block, record_size
from cohortloom.functions.expressions import named
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.graphs import (
    connected_components,
    compute_degrees,
    find_greedy_vertex_cover,
)
from cohortloom.operators.samples import Samples
from cohortloom.session import checkpoint, get_task_slots

FIRST_DEGREE_MIN_KINSHIP = 0.177
SECOND_DEGREE_MIN_KINSHIP = 0.0884

_MIN_BLOCK, _MAX_BLOCK = 256, 4096
_VARIANTS_AT_ONCE = 512
_RANGE_PER_SAMPLE = 24
# Columns: calls 0, 1, 2 and missing. Rows: called, heterozygous, homozygous, signed homozygous.
_INDICATORS = np.array(
    [[1, 1, 1, 0], [0, 1, 0, 0], [1, 0, 1, 0], [-1, 0, 1, 0]], np.float32
)


def find_related_pairs(
    genotypes: Genotypes,
    min_kinship: float = SECOND_DEGREE_MIN_KINSHIP,
    block_samples: int | None = None,
    range_variants: int | None = None,
) -> DataFrame:
    """Return the sample pairs with kinship of at least ``min_kinship``, and the underlying counts.

    The sample-by-sample matrix is computed as a blocked matrix product. Each task computes one tile
    over one range of variants, received as packed blocks. Each tile's counts are then summed across
    ranges, and only related pairs are emitted as rows. The block size determines memory per task.
    """
    n_samples = len(genotypes.axis)
    n_variants = genotypes.variants.count()
    if block_samples is None:
        blocks_per_side = math.isqrt(
            2 * get_task_slots(genotypes.variants.sparkSession)
        )
        block_samples = min(
            max(math.ceil(n_samples / blocks_per_side), _MIN_BLOCK), _MAX_BLOCK
        )
    # Size each range so that its input calls are larger than the partial counts it shuffles.
    n_ranges = n_variants // (range_variants or _RANGE_PER_SAMPLE * block_samples) + 1
    block_size = 4 * record_size(block_samples)
    sample_blocks = [
        slice(start, start + block_size) for start in range(0, n_samples, block_size)
    ]
    tiles = list(combinations_with_replacement(sample_blocks, 2))
    load = genotypes.axis.load
    n_tiles = max(len(tiles), 1)

    def split_into_tiles(
        blocks: Iterator[Block], samples: Samples
    ) -> Iterator[Columns]:
        n_blocks = max(_VARIANTS_AT_ONCE // variants_per_block(n_samples), 1)
        packed = (
            (b.values("variant_no"), BED.pack(b.calls)) for b in blocks if len(b.calls)
        )
        for batch in batched(packed, n_blocks):
            variant_nos, records = map(np.concatenate, zip(*batch, strict=True))
            for start in range(0, len(records), _VARIANTS_AT_ONCE):
                rows = records[start : start + _VARIANTS_AT_ONCE]
                range_no = zlib.crc32(variant_nos[start].tobytes()) % n_ranges
                for tile_no, (low, high) in enumerate(tiles):
                    sides = (low,) if low == high else (low, high)
                    calls = np.hstack(
                        [rows[:, side.start // 4 : side.stop // 4] for side in sides]
                    )
                    task_id = tile_no * n_ranges + range_no
                    yield {
                        "task": task_id,
                        "n_variants": len(rows),
                        "calls": calls.tobytes(),
                    }

    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        for task_id, rows in iter_sorted_groups(batches, "task"):
            shape = [len(range(n_samples)[side]) for side in tiles[task_id // n_ranges]]
            counts = _compute_tile_counts(iter_rows(rows), *shape)
            for start in range(0, shape[0], _MIN_BLOCK):
                stripe = counts[:, start : start + _MIN_BLOCK].tobytes()
                yield {
                    "stripe": task_id // n_ranges * block_size + start,
                    "counts": stripe,
                }

    def reduce_to_pairs(batches: Batches) -> Iterator[Columns]:
        ids = load()["iid"]
        for stripe, rows in iter_sorted_groups(batches, "stripe"):
            (low, high), start = tiles[stripe // block_size], stripe % block_size
            left = ids[low][start : start + _MIN_BLOCK]
            right = ids[high]
            counts = sum(
                np.frombuffer(row["counts"], np.int32) for row in iter_rows(rows)
            )
            diagonal = start + 1 if low == high else -block_size
            yield _extract_related_pairs(
                counts.reshape(3, len(left), -1), left, right, min_kinship, diagonal
            )

    blocks = genotypes.scan(
        split_into_tiles, "task int, n_variants int, calls binary", using=["variant_no"]
    )
    by_task = blocks.repartitionById(n_tiles * n_ranges, "task")
    stripes = map_partitions(
        by_task, compute_partial_counts, "stripe bigint, counts binary"
    )
    schema = """iid_a bigint, iid_b bigint, both_het bigint, opposite bigint, het_sum bigint,
                kinship double"""
    # With a single range each stripe is already complete, so no shuffle is needed.
    if n_ranges > 1:
        stripes = stripes.repartition(n_tiles, "stripe").sortWithinPartitions("stripe")
    return map_partitions(stripes, reduce_to_pairs, schema)


def _compute_tile_counts(blocks: Iterator[dict], n_low: int, n_high: int) -> np.ndarray:
    """Return the both_het, opposite and het_sum matrices for a tile's two sample blocks."""
    products = np.zeros((len(_INDICATORS), n_low, n_high), np.int32)
    for block in blocks:
        packed = np.frombuffer(block["calls"], np.uint8).reshape(
            block["n_variants"], -1
        )
        low, high = np.hsplit(packed, [record_size(n_low)])
        left = _unpack_indicators(low, n_low)
        right = _unpack_indicators(high, n_high) if high.size else left
        for total, a, b in zip(products, left, right, strict=True):
            total += (a.T @ b).astype(np.int32)
    both_called, both_het, both_hom, same_minus_opposite = products
    return np.stack(
        [
            both_het,
            (both_hom - same_minus_opposite) // 2,
            both_called - both_hom + both_het,
        ]
    )


def _unpack_indicators(packed: np.ndarray, n_samples: int) -> list[np.ndarray]:
    """Unpack calls into one variant-by-sample matrix for each row of ``_INDICATORS``."""
    packed, byte_to_calls = packed.astype(np.intp), BED.unpack(
        np.arange(256)[:, None], 4
    )
    return [
        np.take(values[byte_to_calls], packed, axis=0).reshape(len(packed), -1)[
            :, :n_samples
        ]
        for values in _INDICATORS
    ]


def _extract_related_pairs(
    counts: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_kinship: float,
    diagonal: int,
) -> Columns:
    """Return the related pairs on or above ``diagonal`` in one row stripe of a tile."""
    both_het, opposite, het_sum = counts
    kinship = (both_het - 2 * opposite) / np.where(het_sum > 0, het_sum, np.nan)
    i, j = np.nonzero(np.triu(kinship >= min_kinship, diagonal))
    return {
        "iid_a": np.minimum(left[i], right[j]),
        "iid_b": np.maximum(left[i], right[j]),
        "both_het": both_het[i, j],
        "opposite": opposite[i, j],
        "het_sum": het_sum[i, j],
        "kinship": kinship[i, j],
    }


def cluster_families(
    genotypes: Genotypes, min_kinship: float = FIRST_DEGREE_MIN_KINSHIP
) -> DataFrame:
    """Return (iid, family_id, family_size), labelling connected components by their lowest iid."""
    roots = connected_components(_build_kinship_edges(genotypes, min_kinship))
    families = roots.groupBy("root").agg(
        *named(family_id="min(node)", family_size="count(*)")
    )
    members = roots.join(families, "root").withColumnRenamed("node", "iid")
    return genotypes.axis.selected.join(members, "iid", "left").selectExpr(
        "iid",
        "coalesce(family_id, iid) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def select_unrelated_samples(
    genotypes: Genotypes, min_kinship: float = SECOND_DEGREE_MIN_KINSHIP
) -> DataFrame:
    """Return (iid, n_relatives, chosen), where ``chosen`` marks a maximal set of unrelated samples.

    Samples with fewer relatives take priority, which keeps both parents rather than their child.
    """
    edges = checkpoint(_build_kinship_edges(genotypes, min_kinship))
    degrees = broadcast_if_small(compute_degrees(edges))
    ranked = edges.join(degrees.toDF("a", "rank_a"), "a").join(
        degrees.toDF("b", "rank_b"), "b"
    )
    dropped = find_greedy_vertex_cover(ranked).selectExpr(
        "node AS iid", "false AS chosen"
    )
    return (
        genotypes.axis.selected.select("iid")
        .join(degrees.toDF("iid", "n_relatives"), "iid", "left")
        .join(dropped, "iid", "left")
        .fillna({"n_relatives": 0, "chosen": True})
    )


def _build_kinship_edges(genotypes: Genotypes, min_kinship: float) -> DataFrame:
    return find_related_pairs(genotypes, min_kinship).selectExpr(
        "iid_a AS a", "iid_b AS b"
    )
