"""Rare-variant burden tests based on each sample's total dosage in a genomic region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import named
from cohortloom.operators.association import trend_terms, with_trend_test
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.cohort import unpivot_phenotypes
from cohortloom.operators.frequencies import find_rare_variant_carriers
from cohortloom.operators.genotypes import Genotypes
from cohortloom.session import checkpoint, run_concurrently

REGION_BASES = 50_000

_REGION_KEYS = ["chr", "region_start"]
_STRATUM_KEYS = ["phenotype", "group"]


def burden_tests(
    genotypes: Genotypes,
    samples: DataFrame,
    phenotypes: Sequence[str],
    af_threshold: float,
    region_bases: int = REGION_BASES,
) -> DataFrame:
    """Run a trend test of each region's burden against each phenotype, stratified by group.

    ``samples`` has ``iid``, ``group`` and the phenotypes. A variant is rare if its alternate allele
    frequency among the samples of ``genotypes`` is below ``af_threshold``. Only carriers produce
    rows; non-carriers have burden 0 and are accounted for in the stratum totals.
    """
    outcomes = unpivot_phenotypes(samples, ["iid", "group"], phenotypes).where(
        "value IS NOT NULL"
    )
    carriers = find_rare_variant_carriers(
        genotypes, af_threshold, ["variant_no", "chr", "pos"]
    ).selectExpr(
        "chr",
        f"pos - pmod(pos, {region_bases}) AS region_start",
        "variant_no",
        "iid",
        "dosage",
    )
    carriers, outcomes = run_concurrently(
        samples.sparkSession,
        lambda: checkpoint(carriers),
        lambda: broadcast_if_small(outcomes),
    )
    strata = outcomes.groupBy(*_STRATUM_KEYS).agg(
        *named(n="count(*)", sum_y="sum(value)")
    )
    strata = strata.selectExpr("*", "sum(n) OVER (PARTITION BY phenotype) AS n_samples")
    burden_sums = (
        carriers.groupBy(*_REGION_KEYS, "iid")
        .agg(*named(x="sum(dosage)"))
        .join(outcomes, "iid")
        .groupBy(*_REGION_KEYS, *_STRATUM_KEYS)
        .agg(
            *named(
                sum_x="sum(x)",
                sum_xx="sum(x * x)",
                sum_xy="sum(x * value)",
                n_cases="count_if(value = 1)",
                n_controls="count_if(value = 0)",
            )
        )
    )
    carrier_aggs = named(
        case_carriers="sum(n_cases)", control_carriers="sum(n_controls)"
    )
    totals = (
        burden_sums.join(broadcast_if_small(strata), _STRATUM_KEYS)
        .groupBy(*_REGION_KEYS, "phenotype", "n_samples")
        .agg(*carrier_aggs, *trend_terms())
    )
    variant_counts = carriers.groupBy(*_REGION_KEYS).agg(
        *named(n_variants="count(DISTINCT variant_no)")
    )
    count_columns = "n_variants", "n_samples", "case_carriers", "control_carriers"
    results = with_trend_test(totals.join(variant_counts, _REGION_KEYS))
    return results.select(*_REGION_KEYS, "phenotype", *count_columns, "chi2", "p")
