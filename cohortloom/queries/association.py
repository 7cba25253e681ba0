"""Variant-phenotype association tests and downstream analyses."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import association
from cohortloom.plans import analysis
from cohortloom.queries import build_standard_study
from cohortloom.session import new_scratch_folder

_EFFECT_COLUMNS = (
    "variant_no",
    "superpopulation",
    "n_samples",
    "n_cases",
    "beta",
    "se",
    "p",
)


def covariate_null_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the null model (age and sex only) for the target phenotype in each ancestry group."""
    study = build_standard_study(spark, folder)
    return association.fit_null_models(study.design, study.analysis).drop("status")


def trend_association(spark: SparkSession, folder: str) -> DataFrame:
    """Run a fast, ancestry-stratified trend test for every WGS variant and phenotype."""
    tests = analysis.trend_tests(build_standard_study(spark, folder))
    return tests.select("variant_no", "phenotype", "n_samples", "chi2", "p")


def genomic_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the genomic inflation of each phenotype's trend statistics to detect confounding."""
    return association.inflation(
        analysis.trend_tests(build_standard_study(spark, folder))
    )


def association_clumps(spark: SparkSession, folder: str) -> DataFrame:
    """Clump associated variants, assigning each to the lead variant of its locus."""
    clumps = analysis.clumps(build_standard_study(spark, folder))
    return clumps.select("phenotype", "variant_no", "lead_variant_no", "is_lead")


def fine_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 95% credible set for the causal variant at each locus."""
    return analysis.credible_sets(build_standard_study(spark, folder))


def rare_variant_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Run a burden test of rare WGS variants for each 50 kb region and phenotype."""
    return analysis.run_burden_tests(build_standard_study(spark, folder))


def lead_phenome_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Run a phenome-wide scan (PheWAS) of each lead variant against every condition."""
    return analysis.run_lead_phenome_scan(build_standard_study(spark, folder))


def logistic_association(spark: SparkSession, folder: str) -> DataFrame:
    """Write each WGS variant's effect estimate per ancestry group, adjusted for age and sex."""
    study = build_standard_study(spark, folder)
    output_dir = new_scratch_folder(spark, "effects")
    return analysis.write_group_effects(study, output_dir).select(*_EFFECT_COLUMNS)


def pc_adjusted_association(spark: SparkSession, folder: str) -> DataFrame:
    """Write effect estimates also adjusted for leave-one-chromosome-out principal components."""
    study = build_standard_study(spark, folder)
    output_dir = new_scratch_folder(spark, "adjusted-effects")
    effects = analysis.write_group_effects(study, output_dir, use_components=True)
    return effects.select(*_EFFECT_COLUMNS, "status", "n_without_components")


def meta_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write one effect estimate per variant, meta-analysed across non-excluded ancestry groups."""
    study = build_standard_study(spark, folder)
    output_dir = new_scratch_folder(spark, "combined-effects")
    meta_effects = analysis.write_meta_analysis(
        study, analysis.estimate_group_effects(study), output_dir
    )
    return meta_effects.select(
        "variant_no", "n_groups", "n_samples", "beta", "se", "p", "heterogeneity_q"
    )


def polygenic_score(spark: SparkSession, folder: str) -> DataFrame:
    """Write cross-validated variant weights for the target phenotype and score the cohort."""
    return analysis.score_cohort(
        build_standard_study(spark, folder), new_scratch_folder(spark, "weights")
    )
