"""Linkage disequilibrium (LD): correlation between the calls of nearby variants."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Batches, Columns, map_groups
from cohortloom.functions.calls import (
    BED,
    MISSING,
    matrix_to_binary,
    binary_to_matrix,
    count_calls,
)
from cohortloom.functions.expressions import named
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.graphs import find_greedy_vertex_cover
from cohortloom.session import checkpoint, get_cpu_bound_partitions

WINDOW_BASES = 50_000
MIN_R2 = 0.2
SLICE_VARIANTS = 512

_WINDOWS_PER_BIN = 4
_SAMPLES_PER_BATCH = 8192
_POSITION_COLUMNS = ("variant_no", "chr", "pos")


def find_correlated_pairs(
    genotypes: Genotypes, window: int = WINDOW_BASES, min_r2: float = MIN_R2
) -> DataFrame:
    """Return (variant_a, variant_b, n_both, r2) within ``window`` bases where r2 >= ``min_r2``."""
    non_constant = _pack_variants(genotypes).where("varies")
    return _correlate_variants(
        non_constant, genotypes.variants, len(genotypes.axis), window, min_r2
    )


class LinkageGraph(NamedTuple):
    """A graph of correlated variants, with exact duplicates collapsed into one node.

    ``variants`` maps each ``variant_no`` to its ``node``, the lowest number among the ``n_copies``
    that share its position and calls. ``links`` holds the edges between nodes ``a`` and ``b``.
    Duplicates are in LD with each other and with the same variants, so their pairs are not stored.
    """

    variants: DataFrame
    links: DataFrame


def build_linkage_graph(
    genotypes: Genotypes, window: int, min_r2: float
) -> LinkageGraph:
    dedup_keys = ["chr", "pos", "digest"]
    packed = checkpoint(
        _pack_variants(genotypes).selectExpr("*", "sha2(bed_record, 256) AS digest")
    )
    duplicates = (
        packed.where("varies")
        .groupBy(*dedup_keys)
        .agg(*named(original="min(variant_no)", n_copies="count(*)"))
        .where("n_copies > 1")
    )
    variants = packed.join(
        broadcast_if_small(duplicates), dedup_keys, "left"
    ).selectExpr(
        *packed.columns,
        "coalesce(original, variant_no) AS node",
        "coalesce(n_copies, 1) AS n_copies",
    )
    nodes = variants.where("varies AND variant_no = node").select(
        *_POSITION_COLUMNS, "bed_record"
    )
    pairs = _correlate_variants(nodes, nodes, len(genotypes.axis), window, min_r2)
    edges = checkpoint(pairs.selectExpr("variant_a AS a", "variant_b AS b"))
    return LinkageGraph(variants.select("variant_no", "node", "n_copies"), edges)


def prune(
    genotypes: Genotypes, window: int = WINDOW_BASES, min_r2: float = MIN_R2
) -> DataFrame:
    """Return (variant_no, n_linked, kept), keeping a maximal independent set of the LD graph.

    Variants are visited in hash order, which keeps dependency chains short.
    """
    variants, edges = build_linkage_graph(genotypes, window, min_r2)
    ranked = edges.selectExpr("*", "xxhash64(a) AS rank_a", "xxhash64(b) AS rank_b")
    dropped = find_greedy_vertex_cover(ranked).selectExpr("node", "true AS dropped")
    neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, variant_no)")
        .join(variants.where("n_copies > 1").drop("node"), "variant_no", "left")
        .groupBy("node")
        .agg(*named(n_neighbours="sum(coalesce(n_copies, 1))"))
    )
    return variants.join(
        neighbours.join(dropped, "node", "left"), "node", "left"
    ).selectExpr(
        "variant_no",
        "coalesce(n_neighbours, 0) + n_copies - 1 AS n_linked",
        "variant_no = node AND dropped IS NULL AS kept",
    )


def _pack_variants(genotypes: Genotypes) -> DataFrame:
    """Return each variant's position, packed calls and whether they vary (required for r2)."""

    def pack_calls(calls: np.ndarray) -> Columns:
        *genotype_counts, _ = count_calls(calls)
        varies = np.count_nonzero(genotype_counts, axis=0) > 1
        return {"bed_record": matrix_to_binary(BED.pack(calls)), "varies": varies}

    return genotypes.per_variant(
        pack_calls, "bed_record binary, varies boolean", _POSITION_COLUMNS
    )


def _correlate_variants(
    packed: DataFrame, places: DataFrame, n_samples: int, window: int, min_r2: float
) -> DataFrame:
    """Correlate ``packed`` variants; ``places`` is a cheap DataFrame with at least their positions.

    Chromosomes are split into bins (``zone``), each overlapping the first window of the next, so a
    variant is shuffled about 1.25 times. A dense bin is hashed into slices of about
    ``SLICE_VARIANTS`` variants, and each pair of slices is processed as a separate group.
    """
    bin_size = _WINDOWS_PER_BIN * max(window, 1)
    offset = f"pmod(pos, {bin_size})"
    bin_no = f"(pos - {offset}) DIV {bin_size}"
    bins = f"posexplode(IF({offset} < {window}, array({bin_no}, {bin_no} - 1), array({bin_no})))"
    dense_bins = (
        places.selectExpr("chr", f"{bins} AS (borrowed, zone)")
        .groupBy("chr", "zone")
        .agg(*named(n_slices=f"ceil(count(*) / {SLICE_VARIANTS})"))
        .where("n_slices > 1")
    )
    tile_keys = ["chr", "zone", "low", "high"]
    tiled_variants = (
        packed.selectExpr("*", f"{bins} AS (borrowed, zone)")
        .join(broadcast_if_small(dense_bins), ["chr", "zone"], "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(variant_no), coalesce(n_slices, 1)) AS slice",
            "explode(sequence(0, coalesce(n_slices, 1) - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(slice, partner) AS low", "greatest(slice, partner) AS high"
        )
        .repartition(get_cpu_bound_partitions(packed.sparkSession), *tile_keys)
    )

    def correlate_tile(key: tuple, batches: Batches) -> Iterator[Columns]:
        *_, low, high = key
        rows = pa.Table.from_batches(list(batches))
        variant_nos, pos, is_overlap, slices = (
            rows[name].to_numpy() for name in ("variant_no", "pos", "borrowed", "slice")
        )
        left = np.flatnonzero(slices == low)
        right = np.flatnonzero(slices == high)
        records = binary_to_matrix(rows["bed_record"])
        n_both, r2 = _compute_r2(records[left], records[right], n_samples)
        i, j = np.nonzero(r2 >= min_r2)
        a, b = left[i], right[j]
        # Skip pairs with both variants in the overlap, as their own bin emits them.
        mask = (np.abs(pos[a] - pos[b]) <= window) & (is_overlap[a] + is_overlap[b] < 2)
        if low == high:
            mask &= a < b
        yield {
            "variant_a": np.minimum(variant_nos[a], variant_nos[b])[mask],
            "variant_b": np.maximum(variant_nos[a], variant_nos[b])[mask],
            "n_both": n_both[i, j][mask].astype(np.int64),
            "r2": r2[i, j][mask],
        }

    schema = "variant_a bigint, variant_b bigint, n_both bigint, r2 double"
    return map_groups(tiled_variants, tile_keys, correlate_tile, schema)


def _compute_r2(
    left: np.ndarray, right: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise non-missing counts and r2 (NaN if either is constant) for packed variants."""

    def dosage_powers(records: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
        batch = records[:, start // 4 : (start + _SAMPLES_PER_BATCH) // 4]
        calls = BED.unpack(batch, n_samples - start)
        called = (calls != MISSING).astype(np.float32)
        dosage = calls * called
        return called, dosage, dosage * dosage

    # The sums are integers, small enough per batch of samples to be exact in float32.
    sums = np.zeros((6, len(left), len(right)))
    for start in range(0, n_samples, _SAMPLES_PER_BATCH):
        x = dosage_powers(left, start)
        y = dosage_powers(right, start)
        exponents = [(0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1)]
        for total, (i, j) in zip(sums, exponents, strict=True):
            total += x[i] @ y[j].T
    n, sx, sy, sxx, syy, sxy = sums
    denominator = (n * sxx - sx * sx) * (n * syy - sy * sy)
    return n, (n * sxy - sx * sy) ** 2 / np.where(denominator > 0, denominator, np.nan)
