"""Per-sample QC metrics for detecting failed, contaminated and swapped samples."""

from pyspark.sql import DataFrame

from cohortloom.functions.batches import Columns
from cohortloom.functions.calls import MISSING, count_calls, count_true
from cohortloom.functions.expressions import named
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.samples import Samples
from cohortloom.operators.wgs_qc import IS_TRANSITION
from cohortloom.session import checkpoint
from cohortloom.settings import SampleLimits

PASSED = "ok"

# Heterozygous X calls in males are genotyping errors, expected in fewer than 1 in this many calls.
_MALE_HET_ODDS = 10


def compute_heterozygosity(genotypes: Genotypes) -> DataFrame:
    """Compute each sample's missing rate and ratio of observed to expected heterozygous calls."""

    def compute_metrics(block: Block, samples: Samples) -> Columns:
        frequency = count_calls(block.calls).frequency
        is_called = block.calls != MISSING
        n_called = count_true(is_called, axis=0)
        return {
            "n_called": n_called,
            "n_missing": len(is_called) - n_called,
            "n_het": count_true(block.calls == 1, axis=0),
            "expected_het": (2 * frequency * (1 - frequency)) @ is_called,
        }

    return genotypes.per_sample(
        compute_metrics,
        n_called="bigint",
        n_missing="bigint",
        n_het="bigint",
        expected_het="double",
    ).selectExpr(
        "* EXCEPT (expected_het)",
        "try_divide(n_missing, n_called + n_missing) AS missing_rate",
        "expected_het",
        "try_divide(n_het, expected_het) AS het_ratio",
    )


def check_sex(genotypes: Genotypes, persons: DataFrame) -> DataFrame:
    """Infer each sample's sex from X heterozygosity and compare it with the recorded sex at birth."""

    def compute_metrics(block: Block, samples: Samples) -> Columns:
        return {
            "n_called": count_true(block.calls != MISSING, axis=0),
            "n_het": count_true(block.calls == 1, axis=0),
        }

    genetic_sex = f"""CASE WHEN {_MALE_HET_ODDS} * n_het < n_called THEN 'Male'
                           WHEN n_called > 0 THEN 'Female' END"""
    recorded_sex = persons.where(
        "t_disp_sex_at_birth IN ('Male', 'Female')"
    ).selectExpr("id AS iid", "t_disp_sex_at_birth AS recorded_sex")
    return (
        genotypes.where("chr = 'X'")
        .per_sample(compute_metrics, n_called="bigint", n_het="bigint")
        .selectExpr("*", f"{genetic_sex} AS genetic_sex")
        .join(recorded_sex, "iid", "left")
        .selectExpr("*", "(genetic_sex != recorded_sex) IS TRUE AS mismatch")
    )


def summarize_sequencing(snvs: Genotypes) -> DataFrame:
    """Count missing, heterozygous and homozygous-alt calls, singletons and transitions per sample."""

    def compute_metrics(block: Block, samples: Samples) -> Columns:
        is_het = block.calls == 1
        is_hom_alt = block.calls == 2
        is_carrier = is_het | is_hom_alt
        return {
            "n_missing": count_true(block.calls == MISSING, axis=0),
            "n_het": count_true(is_het, axis=0),
            "n_hom_alt": count_true(is_hom_alt, axis=0),
            "n_singletons": count_true(
                is_het[count_true(is_carrier, axis=1) == 1], axis=0
            ),
            "n_transitions": count_true(is_carrier[block.values("transition")], axis=0),
        }

    metric_names = ["n_missing", "n_het", "n_hom_alt", "n_singletons", "n_transitions"]
    return snvs.transform(
        lambda variants: variants.selectExpr("*", f"{IS_TRANSITION} AS transition")
    ).per_sample(
        compute_metrics, using=["transition"], **dict.fromkeys(metric_names, "bigint")
    )


def determine_exclusions(
    array_samples: DataFrame,
    wgs_samples: DataFrame,
    call_rates: DataFrame,
    sex_checks: DataFrame,
    concordance: DataFrame,
    duplicates: DataFrame,
    limits: SampleLimits,
) -> DataFrame:
    """Return the first exclusion reason, or ``PASSED``, for each ``iid`` in either genotype set.

    The reasons are missing calls, a sex mismatch, discordance between the two sets, and being a
    duplicate of a lower id that passes those checks. A null metric never excludes a sample.
    """
    reason = f"""CASE WHEN missing_rate > {limits.max_missing}D THEN 'missing_calls'
                     WHEN mismatch THEN 'sex_mismatch'
                     WHEN discordance > {limits.max_discordance}D THEN 'mixed_up' END"""
    qc_results = checkpoint(
        array_samples.selectExpr("iid", "true AS in_array")
        .join(wgs_samples.selectExpr("iid", "true AS in_wgs"), "iid", "full")
        .fillna(False)
        .join(call_rates.select("iid", "missing_rate"), "iid", "left")
        .join(concordance.select("iid", "discordance"), "iid", "left")
        .join(sex_checks.select("iid", "mismatch"), "iid", "left")
        .selectExpr("* EXCEPT (mismatch)", f"{reason} AS fault")
    )
    passing_ids = qc_results.where("fault IS NULL").selectExpr("iid AS iid_a")
    originals = (
        duplicates.join(passing_ids, "iid_a", "left_semi")
        .groupBy(*named(iid="iid_b"))
        .agg(*named(original="min(iid_a)"))
    )
    return qc_results.join(originals, "iid", "left").selectExpr(
        "* EXCEPT (fault, original)",
        f"coalesce(fault, IF(original IS NULL, '{PASSED}', 'duplicate')) AS verdict",
        "IF(fault IS NULL, original, NULL) AS duplicate_of",
    )
