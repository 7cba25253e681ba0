"""Queries for cohort selection, the covariate table and cohort summary reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import case_audit, cohort_reports, design, record_reports
from cohortloom.operators.cases import build_timeline
from cohortloom.operators.cohort import cohort_groups
from cohortloom.operators.concepts import compute_transitive_closure
from cohortloom.plans.analysis import write_design_tables
from cohortloom.plans.covariates import (
    CovariateStore,
    publish_covariates,
    read_covariates,
)
from cohortloom.queries import build_standard_study
from cohortloom.session import new_scratch_folder
from cohortloom.study import Study

REFRESH_FROM = date(2023, 1, 1)


def eligible_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Return participants with EHR data and concordant sex and gender."""
    return build_standard_study(spark, folder).eligible


def covariate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish age, sex, ancestry and the severe-illness phenotypes, along with the sample list."""
    output_dir = new_scratch_folder(spark, "covariates")
    publish_covariates(build_standard_study(spark, folder), output_dir)
    return read_covariates(spark, output_dir)


def covariate_refresh_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the covariates as of the end of 2022, merge later loads and flag changed rows."""
    study = build_standard_study(spark, folder)
    store = CovariateStore(study, new_scratch_folder(spark, "covariate-store"))
    is_new = f"loaded_at >= TIMESTAMP_NTZ '{REFRESH_FROM}'"
    store.merge(study.records.where(f"NOT {is_new}"))
    baseline_version = store.table.version
    store.merge(study.records.where(is_new))
    return store.changes_since(baseline_version)


def phenotype_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's control, excluded and case statuses as load-time validity intervals."""
    study = build_standard_study(spark, folder)
    return case_audit.status_history(study.labelled, study.cohort, study.rule)


def sample_linkage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ID overlap across the persons table, the ancestry file and both genotype datasets."""
    return cohort_reports.linkage_report(
        _link_study_ids(build_standard_study(spark, folder))
    )


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the participants and cases remaining after each inclusion criterion."""
    study = build_standard_study(spark, folder)
    return cohort_reports.attrition(_link_study_ids(study), study.outcomes)


def cohort_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count, sex and age of each phenotype's cases, controls and excluded persons."""
    study = build_standard_study(spark, folder)
    return cohort_reports.characteristics(study.participants, study.rule.phenotypes)


def group_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases, controls and excluded persons per ancestry group, including unknown ancestry."""
    study = build_standard_study(spark, folder)
    members = cohort_groups(study.eligible, study.ancestry)
    return cohort_reports.status_counts(
        study.with_phenotypes(members), study.rule.phenotypes
    )


def window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare case counts across time-window thresholds from 1 to 30 days."""
    study = build_standard_study(spark, folder)
    timeline = build_timeline(study.labelled)
    return cohort_reports.window_sensitivity(
        timeline, study.cohort, study.rule.phenotypes
    )


def hierarchy_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Report status changes when concept sets expand transitively instead of by a single lookup."""
    study = build_standard_study(spark, folder)
    closure = compute_transitive_closure(study.tables["concept_hierarchy"])
    expanded_study = replace(
        study, tables=study.tables.replacing(concept_hierarchy=closure)
    )
    before = study.participants
    after = expanded_study.participants
    return case_audit.status_changes(before, after, study.rule.phenotypes)


def phenotype_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the case overlap for each pair of phenotypes."""
    study = build_standard_study(spark, folder)
    return cohort_reports.phenotype_overlap(study.participants, study.rule.phenotypes)


def comorbidity_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each condition's enrichment in cases versus controls to identify confounders."""
    study = build_standard_study(spark, folder)
    return record_reports.compute_comorbidity_enrichment(
        study.conditions, study.participants, study.rule.phenotypes
    )


def analysis_design_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-group design tables of the target phenotype, covariates and interaction terms."""
    return write_design_tables(
        build_standard_study(spark, folder), new_scratch_folder(spark, "design")
    )


def pooled_analysis_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Select cases and controls for the pooled analysis of all non-excluded ancestry groups."""
    study = build_standard_study(spark, folder)
    persons = study.with_phenotypes(study.eligible)
    return design.select_pooled_samples(
        persons, study.ancestry, study.rule.phenotypes, study.analysis
    )


def matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Match up to four controls to each case on ancestry group, sex and birth decade."""
    study = build_standard_study(spark, folder)
    eligible = study.with_phenotypes(study.eligible)
    all_persons = study.tables["persons"]
    strata = design.build_matching_strata(
        eligible, study.ancestry, all_persons, study.analysis.phenotype
    )
    return design.match_controls(strata)


def _link_study_ids(study: Study) -> DataFrame:
    tables = study.tables
    return cohort_reports.link_ids(
        tables["persons"],
        study.ancestry,
        tables["array_samples"],
        tables["wgs_samples"],
    )
