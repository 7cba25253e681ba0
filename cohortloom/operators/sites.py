"""Compare variants that share a site, within the sequencing data or between it and the array.

A site may have any number of duplicates. Instead of comparing their calls pairwise, they are
aggregated into a *tally*: the count of each genotype call per sample at that site. Tallies are
partially aggregated within each task before the shuffle.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Batches, Columns, map_partitions, slice_batches
from cohortloom.functions.calls import (
    MISSING,
    binary_to_matrix,
    variants_per_block,
    count_true,
)
from cohortloom.functions.expressions import IS_AUTOSOME, named, upper_case
from cohortloom.functions.runs import run_offsets, run_starts, to_binary
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.salting import join_salted
from cohortloom.operators.samples import Samples

_TALLY_SCHEMA = """site string, side int, n_copies bigint, n_missing bigint, best bigint,
                   counts binary"""
_NON_MISSING_CALLS = np.arange(3, dtype=np.uint8)[:, None]


class _Tallies(NamedTuple):
    """Call counts per site and comparison side; ``counts`` is indexed by (row, call, sample).

    ``best`` is the variant_no of the copy with the fewest missing calls; ``n_missing`` is that count.
    """

    site: np.ndarray
    side: np.ndarray
    n_copies: np.ndarray
    n_missing: np.ndarray
    best: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Tallies":
        return _Tallies(*(column[rows] for column in self))

    def added_up(self) -> "_Tallies":
        """Aggregate consecutive rows with the same site and side into one row."""
        is_run_start = run_starts(self.site, self.side)
        if is_run_start.all():
            return self
        starts = np.flatnonzero(is_run_start)
        best = self.take(
            np.lexsort((self.best, self.n_missing, np.cumsum(is_run_start)))[starts]
        )
        return best._replace(
            n_copies=np.add.reduceat(self.n_copies, starts),
            counts=np.add.reduceat(self.counts, starts, dtype=np.int32),
        )


def align_sites(array_variants: DataFrame, snvs: DataFrame) -> DataFrame:
    """Join array and sequenced variants on position and classify how their alleles match."""

    def complement(allele: str) -> str:
        return f"decode({allele}, 'A', 'T', 'T', 'A', 'C', 'G', 'G', 'C')"

    probes = array_variants.where(IS_AUTOSOME).selectExpr(
        "variant_no AS array_variant_no",
        "chr",
        "pos",
        f"{upper_case('allele1')} AS first",
        f"{upper_case('allele2')} AS second",
    )
    wgs_variants = snvs.selectExpr(
        "variant_no AS wgs_variant_no",
        "chr",
        "pos",
        f"{upper_case('ref_allele')} AS ref",
        f"{upper_case('alt_allele')} AS alt",
    )
    flipped_first = complement("first")
    flipped_second = complement("second")
    relation = f"""CASE WHEN {complement("ref")} = alt THEN 'ambiguous'
                        WHEN first = alt AND second = ref THEN 'same'
                        WHEN first = ref AND second = alt THEN 'swapped'
                        WHEN {flipped_first} = alt AND {flipped_second} = ref THEN 'flipped'
                        WHEN {flipped_first} = ref AND {flipped_second} = alt THEN 'flipped_swapped'
                        ELSE 'mismatch' END"""
    return join_salted(wgs_variants, probes, ["chr", "pos"]).selectExpr(
        "array_variant_no", "wgs_variant_no", f"{relation} AS relation"
    )


def find_duplicate_ids(snvs: Genotypes) -> DataFrame:
    """Find duplicate variant ids, with the most complete copy and the count of conflicting samples.

    Duplicates are detected from the metadata columns alone; only their calls are decoded.
    """
    duplicate_ids = (
        snvs.variants.groupBy("variant_id").count().where("count > 1").drop("count")
    )
    duplicates = snvs.transform(
        lambda variants: variants.join(
            broadcast_if_small(duplicate_ids), "variant_id", "left_semi"
        ).selectExpr("*", "variant_id AS site", "0 AS side", "false AS mirrored")
    )
    n_samples = len(snvs.axis)

    def summarise_duplicates(batches: Batches) -> Iterator[Columns]:
        for tallies in _merge_tallies(batches, n_samples):
            yield {
                "variant_id": tallies.site,
                "n_copies": tallies.n_copies,
                "best_variant_no": tallies.best,
                "n_conflicts": count_true((tallies.counts > 0).sum(axis=1) > 1, axis=1),
            }

    return map_partitions(
        _compute_partial_tallies(duplicates)
        .repartition("site")
        .sortWithinPartitions("site"),
        summarise_duplicates,
        "variant_id string, n_copies bigint, best_variant_no bigint, n_conflicts bigint",
    )


def compute_concordance(array: Genotypes, snvs: Genotypes) -> DataFrame:
    """Compute per-person discordance of array and sequencing calls at sites with matching alleles.

    Both sets must select the same persons. Calls are recoded so that both count the same allele.
    """

    def with_site_key(
        variants: DataFrame, side: int, coded: str, other: str
    ) -> DataFrame:
        alleles = f"least({coded}, {other}), greatest({coded}, {other})"
        site = f"concat_ws(':', chr, pos, {alleles})"
        is_swapped = f"{coded} < {other}"
        return variants.select(
            "*", *named(site=site, side=str(side), mirrored=is_swapped)
        )

    probes = array.autosomes().where("length(allele1) = 1 AND length(allele2) = 1")
    sides = [
        probes.transform(
            lambda variants: with_site_key(variants, 0, "allele1", "allele2")
        ),
        snvs.transform(
            lambda variants: with_site_key(variants, 1, "alt_allele", "ref_allele")
        ),
    ]
    array_sites, wgs_sites = (side.variants.select("site").distinct() for side in sides)
    shared_sites = broadcast_if_small(array_sites.join(wgs_sites, "site", "left_semi"))
    array_tallies, wgs_tallies = (
        _compute_partial_tallies(
            side.transform(lambda df: df.join(shared_sites, "site", "left_semi"))
        )
        for side in sides
    )
    tallies = array_tallies.union(wgs_tallies)
    load_samples = array.axis.load

    def compare_calls(batches: Batches) -> Iterator[Columns]:
        ids = np.sort(load_samples()["iid"])
        n_compared, n_concordant = np.zeros((2, len(ids)), np.int64)
        # Each shared site has two consecutive tallies: array first, then sequencing.
        for merged in _merge_tallies(batches, len(ids)):
            array_counts = merged.counts[0::2]
            wgs_counts = merged.counts[1::2]
            n_compared += (array_counts.sum(axis=1) * wgs_counts.sum(axis=1)).sum(
                axis=0
            )
            n_concordant += np.einsum(
                "vcs,vcs->s", array_counts, wgs_counts, dtype=np.int64
            )
        yield {
            "iid": ids,
            "n_compared": n_compared,
            "n_discordant": n_compared - n_concordant,
        }

    return (
        map_partitions(
            tallies.repartition("site").sortWithinPartitions("site", "side"),
            compare_calls,
            "iid bigint, n_compared bigint, n_discordant bigint",
        )
        .union(array.axis.selected.selectExpr("iid", "0", "0"))
        .groupBy("iid")
        .agg(*named(n_compared="sum(n_compared)", n_discordant="sum(n_discordant)"))
        .selectExpr("*", "try_divide(n_discordant, n_compared) AS discordance")
    )


def _compute_partial_tallies(genotypes: Genotypes) -> DataFrame:
    """Compute one partial tally per task and ``site``, with samples sorted by id.

    Rows flagged as ``mirrored`` are recoded to count the other allele.
    """

    def tally_variants(blocks: Iterator[Block], samples: Samples) -> Iterator[_Tallies]:
        sample_order = np.argsort(samples["iid"])
        for block in blocks:
            calls = np.take(block.calls, sample_order, axis=1)
            is_swapped = block.values("mirrored")
            call_codes = np.where(
                is_swapped[:, None, None], _NON_MISSING_CALLS[::-1], _NON_MISSING_CALLS
            )
            yield _Tallies(
                block.values("site"),
                block.values("side"),
                np.ones(len(calls), np.int64),
                count_true(calls == MISSING, axis=1),
                block.values("variant_no"),
                calls[:, None] == call_codes,
            )

    def aggregate_partition(
        blocks: Iterator[Block], samples: Samples
    ) -> Iterator[Columns]:
        for tallies in _aggregate_blocks_by_site(tally_variants(blocks, samples)):
            flat = tallies._replace(
                counts=tallies.counts.reshape(len(tallies.site), -1)
            )
            unique = flat.take(flat.n_copies == 1)
            duplicated = flat.take(flat.n_copies > 1)
            yield unique._asdict() | {
                "counts": to_binary(np.packbits(unique.counts, axis=1))
            }
            yield duplicated._asdict() | {
                "counts": to_binary(duplicated.counts.astype(np.int32))
            }

    sorted_by_site = genotypes.transform(
        lambda variants: variants.sortWithinPartitions("site")
    )
    return sorted_by_site.scan(
        aggregate_partition,
        _TALLY_SCHEMA,
        using=["site", "side", "mirrored", "variant_no"],
    )


def _merge_tallies(batches: Batches, n_samples: int) -> Iterator[_Tallies]:
    """Decode and merge ``_compute_partial_tallies`` rows, which must be sorted by site and side."""
    block_size = variants_per_block(3 * n_samples)

    def decode_batches() -> Iterator[_Tallies]:
        for batch in slice_batches(batches, block_size):
            columns = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in _Tallies._fields[:-1]
            ]
            is_unique = batch["n_copies"].to_numpy() == 1
            counts = np.zeros((len(batch), 3 * n_samples), np.int32)
            if is_unique.any():
                bits = binary_to_matrix(batch["counts"].filter(is_unique))
                counts[is_unique] = np.unpackbits(bits, axis=1, count=3 * n_samples)
            if not is_unique.all():
                counts[~is_unique] = binary_to_matrix(
                    batch["counts"].filter(~is_unique)
                ).view(np.int32)
            yield _Tallies(*columns, counts.reshape(len(batch), 3, n_samples))

    return _aggregate_blocks_by_site(decode_batches())


def _aggregate_blocks_by_site(blocks: Iterable[_Tallies]) -> Iterator[_Tallies]:
    """Aggregate site-sorted blocks, buffering each block's last site as it may continue in the next."""
    buffer: list[_Tallies] = []
    for block in blocks:
        if len(block.site):
            tallies = _Tallies(
                *map(np.concatenate, zip(*buffer, block, strict=True))
            ).added_up()
            if last_site_start := run_offsets(tallies.site)[-2]:
                yield tallies.take(slice(last_site_start))
            buffer = [tallies.take(slice(last_site_start, None))]
    yield from buffer
