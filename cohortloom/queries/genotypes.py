"""Variant and sample QC reports for array and whole-genome sequencing (WGS) data."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import array_qc, frequencies, sample_qc, sites
from cohortloom.operators.samples import reindex_sample_sheets
from cohortloom.operators.wgs_qc import (
    select_biallelic_snvs,
    build_filter_report,
    filter_wgs,
)
from cohortloom.plans import screening
from cohortloom.queries import build_standard_study
from cohortloom.session import run_concurrently, new_scratch_folder


def kept_sample_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return both sample sheets filtered to the cohort, with each sample's old and new index."""
    study = build_standard_study(spark, folder)
    sheets = {name: study.tables[f"{name}_samples"] for name in ("array", "wgs")}
    return reindex_sample_sheets(sheets, study.cohort_ids).selectExpr(
        *("dataset", "iid", "fid", "sample_idx AS old_idx", "new_idx"),
        *("father", "mother", "sex", "pheno"),
    )


def array_variant_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute QC metrics for each autosomal array variant in the cohort."""
    study = build_standard_study(spark, folder)
    return array_qc.variant_stats(study.array(study.on_array.cohort_ids).autosomes())


def array_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the array variants that pass each of 27 QC threshold combinations."""
    return array_qc.threshold_sweep(array_variant_stats(spark, folder))


def array_sex_chromosome_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ploidy-aware array QC thresholds to X, Y, mitochondrial and unplaced variants."""
    study = build_standard_study(spark, folder)
    cohort_samples = study.tables["array_samples"].join(
        study.on_array.cohort_ids, "iid"
    )
    return array_qc.non_autosomal_qc(
        study.array(cohort_samples.select("iid", "sex")), study.limits
    )


def group_hardy_weinberg(spark: SparkSession, folder: str) -> DataFrame:
    """Test Hardy-Weinberg equilibrium per ancestry group to avoid deviations caused by pooling."""
    study = build_standard_study(spark, folder)
    return array_qc.hardy_weinberg_by_group(
        study.array(study.on_array.group_ids).autosomes()
    )


def differential_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Test each array variant for a difference in missing rate between cases and controls."""
    study = build_standard_study(spark, folder)
    phenotype = study.analysis.phenotype
    case_control_samples = study.on_array.participants.where(
        f"{phenotype} IS NOT NULL"
    ).selectExpr("person_id AS iid", f"{phenotype} = 1 AS is_case")
    return array_qc.differential_missingness(
        study.array(case_control_samples).autosomes()
    )


def array_sample_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute missing rate and heterozygosity per array sample, including non-cohort samples."""
    return sample_qc.compute_heterozygosity(
        build_standard_study(spark, folder).array().autosomes()
    )


def genetic_sex_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag array samples whose sex inferred from chromosome X differs from recorded birth sex."""
    study = build_standard_study(spark, folder)
    return sample_qc.check_sex(study.array(), study.tables["persons"])


def wgs_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count dropped WGS variants by reason and retained ones by type, per chromosome."""
    return build_filter_report(
        build_standard_study(spark, folder).tables["wgs_variants"]
    )


def wgs_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate WGS variant IDs and the record to keep for each."""
    return sites.find_duplicate_ids(build_standard_study(spark, folder).filtered_wgs)


def wgs_sample_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count genotype calls by type for each cohort sample across the filtered WGS variants."""
    return sample_qc.summarize_sequencing(
        build_standard_study(spark, folder).filtered_wgs
    )


def group_allele_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-ancestry-group allele frequencies of WGS variants that meet the MAF threshold."""
    study = build_standard_study(spark, folder)
    genotypes = filter_wgs(study.wgs(study.sequenced.group_ids))
    return frequencies.compute_group_frequencies(genotypes, study.analysis.min_maf)


def rare_variant_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Find carriers of WGS variants that are too rare for single-variant tests."""
    study = build_standard_study(spark, folder)
    return frequencies.find_rare_variant_carriers(
        study.filtered_wgs, study.analysis.min_maf
    )


def approx_variant_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of missing rate and allele frequency in both genotype datasets."""
    study = build_standard_study(spark, folder)
    array_ids = study.on_array.cohort_ids
    wgs_ids = study.sequenced.cohort_ids
    array, wgs = run_concurrently(
        spark, lambda: study.array(array_ids), lambda: study.wgs(wgs_ids)
    )
    return frequencies.compute_variant_quantiles(
        {"array": array.autosomes(), "wgs": wgs.autosomes()}
    )


def array_wgs_site_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the allele alignment of array and WGS variants at the same position."""
    tables = build_standard_study(spark, folder).tables
    return sites.align_sites(
        tables["array_variants"], select_biallelic_snvs(tables["wgs_variants"])
    )


def array_wgs_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-person discordance between array and WGS calls to detect sample swaps."""
    return screening.compute_study_concordance(build_standard_study(spark, folder))


def sample_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag failed, swapped and duplicate cohort samples, and write the list of passing samples."""
    study = build_standard_study(spark, folder)
    return screening.screen_samples(
        study, new_scratch_folder(spark, "screened-samples")
    )
