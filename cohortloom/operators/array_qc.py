"""Variant QC for genotyping arrays: missingness, allele frequency and Hardy-Weinberg (HWE)."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Columns
from cohortloom.functions.calls import CallCounts, count_calls
from cohortloom.functions.expressions import IS_AUTOSOME, named
from cohortloom.functions.hardy_weinberg import ExactTest
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.genotypes import (
    COUNTS_SCHEMA,
    Block,
    Genotypes,
    VariantFilter,
)
from cohortloom.operators.samples import Samples
from cohortloom.settings import QcThresholds

MALE = 1

MISSING_RATE = "try_divide(n_missing, n0 + n1 + n2 + n_missing)"
MAF = "try_divide(n1 + 2 * least(n0, n2), 2 * (n0 + n1 + n2))"


def filter_array(genotypes: Genotypes, thresholds: QcThresholds) -> Genotypes:
    """Keep the autosomal variants that meet ``thresholds`` among the selected samples.

    The filter is applied lazily in the downstream scan, so the calls are decoded only once.
    """

    def build_predicate(samples: Samples) -> Callable[[np.ndarray], np.ndarray]:
        hwe_test = ExactTest(len(samples))

        def passes_qc(calls: np.ndarray) -> np.ndarray:
            counts = count_calls(calls)
            pass_mask = (
                (counts.n_called > 0)
                & (counts.n_missing / max(len(samples), 1) <= thresholds.max_missing)
                & (counts.maf >= thresholds.min_maf)
            )
            passing_counts = CallCounts(*(column[pass_mask] for column in counts))
            pass_mask[pass_mask] = hwe_test.passes(passing_counts, thresholds.min_hwe_p)
            return pass_mask

        return passes_qc

    return replace(
        genotypes.autosomes(),
        screen=VariantFilter(genotypes.axis.load, build_predicate),
    )


def variant_stats(genotypes: Genotypes) -> DataFrame:
    """Compute genotype counts, missing rate, allele frequencies and HWE p-value per variant."""

    def process_blocks(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        hwe_test = ExactTest(len(samples))
        for block in blocks:
            counts = count_calls(block.calls)
            p = np.where(counts.n_called > 0, hwe_test.p_values(counts), np.nan)
            yield block.emit(**counts._asdict(), hwe_p=p)

    return genotypes.scan(
        process_blocks, f"{COUNTS_SCHEMA}, hwe_p double", ["variant_no"]
    ).selectExpr(
        "variant_no",
        *CallCounts._fields,
        f"{MISSING_RATE} AS missing_rate",
        "try_divide(n1 + 2 * n2, 2 * (n0 + n1 + n2)) AS allele1_freq",
        f"{MAF} AS maf",
        "hwe_p",
    )


def threshold_sweep(
    stats: DataFrame,
    max_missing: Sequence[float] = (0.01, 0.02, 0.05),
    min_maf: Sequence[float] = (0.005, 0.01, 0.05),
    hwe_exponents: Sequence[int] = (-6, -15, -30),
) -> DataFrame:
    """Count ``variant_stats`` rows kept, and dropped by each filter, per threshold combination."""
    grid_values = ", ".join(
        f"{missing}D, {maf}D, {exponent}, 1e{exponent}"
        for missing, maf, exponent in product(max_missing, min_maf, hwe_exponents)
    )
    grid_size = len(max_missing) * len(min_maf) * len(hwe_exponents)
    grid = f"stack({grid_size}, {grid_values}) AS (max_missing, min_maf, hwe_exponent, min_hwe_p)"
    keys = ["max_missing", "min_maf", "hwe_exponent"]
    outcome_expr = """CASE WHEN maf IS NULL OR missing_rate > max_missing THEN 'lost_missing'
                   WHEN maf < min_maf THEN 'lost_maf'
                   WHEN hwe_p < min_hwe_p THEN 'lost_hwe'
                   ELSE 'n_kept' END"""
    variant_outcomes = stats.selectExpr("*", grid).selectExpr(
        *keys, f"{outcome_expr} AS fate"
    )
    all_combinations = stats.sparkSession.sql(f"SELECT {grid}").selectExpr(
        *keys, "NULL AS fate"
    )
    outcome_names = ["lost_missing", "lost_maf", "lost_hwe", "n_kept"]
    return (
        variant_outcomes.union(all_combinations)
        .groupBy(*keys)
        .agg(*named(**{name: f"count_if(fate = '{name}')" for name in outcome_names}))
    )


def hardy_weinberg_by_group(genotypes: Genotypes) -> DataFrame:
    """Compute genotype counts and HWE p-value for each variant and group with at least one call."""

    def process_blocks(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        hwe_test = ExactTest(len(samples))
        for block in blocks:
            for group, members in samples.groups.items():
                counts = count_calls(block.calls[:, members])
                p = hwe_test.p_values(counts)
                yield block.emit(superpopulation=group, **counts._asdict(), hwe_p=p)

    schema = "superpopulation string, n0 bigint, n1 bigint, n2 bigint, hwe_p double"
    return genotypes.scan(process_blocks, schema, ["variant_no"]).where(
        "n0 + n1 + n2 > 0"
    )


def differential_missingness(genotypes: Genotypes) -> DataFrame:
    """Compute Pearson's chi-square of missingness against the samples' ``is_case``, per variant."""
    cells = ["cases_missing", "cases_called", "controls_missing", "controls_called"]

    def process_blocks(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        is_case = samples["is_case"]
        for block in blocks:
            all_counts = count_calls(block.calls)
            case_counts = count_calls(block.calls[:, is_case])
            yield block.emit(
                cases_missing=case_counts.n_missing,
                cases_called=case_counts.n_called,
                controls_missing=all_counts.n_missing - case_counts.n_missing,
                controls_called=all_counts.n_called - case_counts.n_called,
            )

    a, b, c, d = (f"double({cell})" for cell in cells)
    margins = f"({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d})"
    chi2 = f"try_divide(({a} + {b} + {c} + {d}) * pow({a} * {d} - {b} * {c}, 2), {margins})"
    schema = ", ".join(f"{cell} bigint" for cell in cells)
    return genotypes.scan(process_blocks, schema, ["variant_no"]).selectExpr(
        "*", f"{chi2} AS chi2"
    )


def non_autosomal_qc(genotypes: Genotypes, thresholds: QcThresholds) -> DataFrame:
    """Run ploidy-aware QC on the non-autosomal variants that ``filter_array`` excludes.

    Samples need the attribute ``sex``. Males carry one X and one Y, everyone else two X and no Y,
    and all carry one mitochondrial genome. A haploid call counts once towards the allele frequency,
    and a heterozygous haploid call is an error that counts as missing. HWE is tested only in
    diploid samples. Unplaced and pseudo-autosomal variants are treated as diploid in all samples.
    """

    def process_blocks(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        hwe_test = ExactTest(len(samples))
        is_male = samples["sex"] == MALE
        for block in blocks:
            males, others = (
                np.array(count_calls(block.calls[:, s])) for s in (is_male, ~is_male)
            )
            male_ploidy, other_ploidy = block.values("male_copies"), block.values(
                "other_copies"
            )
            haploid, diploid = (
                CallCounts(
                    *(
                        males * (male_ploidy == ploidy)
                        + others * (other_ploidy == ploidy)
                    )
                )
                for ploidy in (1, 2)
            )
            yield block.emit(
                n_samples=sum(haploid) + sum(diploid),
                n_missing=haploid.n_missing + haploid.n1 + diploid.n_missing,
                n_haploid_het=haploid.n1,
                allele1_copies=haploid.n2 + diploid.copies,
                called_copies=haploid.n0 + haploid.n2 + 2 * diploid.n_called,
                hwe_p=np.where(
                    diploid.n_called > 0, hwe_test.p_values(diploid), np.nan
                ),
            )

    # Array files name these chromosomes by letter or by number: X is 23, Y is 24 and MT is 26.
    with_ploidy = genotypes.where(f"NOT {IS_AUTOSOME}").transform(
        lambda variants: variants.selectExpr(
            "*",
            "IF(chr IN ('X', '23', 'Y', '24', 'MT', 'M', '26'), 1, 2) AS male_copies",
            """CASE WHEN chr IN ('Y', '24') THEN 0 WHEN chr IN ('MT', 'M', '26') THEN 1
                    ELSE 2 END AS other_copies""",
        )
    )
    schema = """n_samples bigint, n_missing bigint, n_haploid_het bigint,
                allele1_copies bigint, called_copies bigint, hwe_p double"""
    minor_allele_count = "least(allele1_copies, called_copies - allele1_copies)"
    failure_reason = f"""CASE WHEN maf IS NULL OR missing_rate > {thresholds.max_missing}D THEN 'missing'
                       WHEN maf < {thresholds.min_maf}D THEN 'maf'
                       WHEN hwe_p < {thresholds.min_hwe_p}D THEN 'hwe' END"""
    return (
        with_ploidy.scan(
            process_blocks,
            schema,
            ["variant_no", "chr"],
            ["male_copies", "other_copies"],
        )
        .selectExpr(
            "* EXCEPT (allele1_copies, called_copies, hwe_p)",
            "try_divide(n_missing, n_samples) AS missing_rate",
            f"try_divide({minor_allele_count}, called_copies) AS maf",
            "hwe_p",
        )
        .selectExpr("*", f"{failure_reason} AS failed_on")
        .selectExpr("*", "failed_on IS NULL AS passes")
    )


def filter_non_autosomal(genotypes: Genotypes, thresholds: QcThresholds) -> Genotypes:
    """Keep the variants that pass ``non_autosomal_qc``."""
    passing = (
        non_autosomal_qc(genotypes, thresholds).where("passes").select("variant_no")
    )
    return genotypes.where(f"NOT {IS_AUTOSOME}").transform(
        lambda variants: variants.join(
            broadcast_if_small(passing), "variant_no", "left_semi"
        )
    )
