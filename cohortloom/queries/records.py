"""Queries for concepts, health records, severe events and cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import (
    case_audit,
    cases,
    concepts,
    record_reports,
    risk,
    severity,
)
from cohortloom.operators.records import (
    distinct_phenotype_records,
    label_records,
    filter_severe_records,
)
from cohortloom.plans.imports import validate_records
from cohortloom.queries import build_standard_study
from cohortloom.session import new_scratch_folder

RISK_CUTOFF = date(2019, 1, 1)


def concept_set_members(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each master concept to itself and its descendants listed in the hierarchy."""
    tables = build_standard_study(spark, folder).tables
    return concepts.expand_concepts(tables["concept_sets"], tables["concept_hierarchy"])


def hierarchy_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ancestor-descendant pairs, flagging those missing from the hierarchy table."""
    return concepts.compute_transitive_closure(
        build_standard_study(spark, folder).tables["concept_hierarchy"]
    )


def phenotype_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct condition records for each phenotype."""
    study = build_standard_study(spark, folder)
    return distinct_phenotype_records(
        label_records(study.conditions, study.master_lookup)
    )


def severe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct severe events across all four record tables."""
    return severity.severe_events(build_standard_study(spark, folder).labelled)


def severe_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons with any severe event, who are therefore ineligible as controls."""
    return severity.aggregate_severe_persons(
        build_standard_study(spark, folder).labelled
    )


def severe_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each person's severe events into episodes, splitting at gaps of a week or more."""
    return severity.sessionize_severe_events(
        build_standard_study(spark, folder).labelled
    )


def severe_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return severe cases by person and phenotype, with the earliest time and minimum age."""
    study = build_standard_study(spark, folder)
    return cases.severe_cases(study.labelled, study.rule.days)


def case_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Match each phenotype record to its nearest severe event to show why it qualifies or not."""
    study = build_standard_study(spark, folder)
    return case_audit.case_evidence(study.labelled, study.rule.days)


def case_age_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each case's recorded age, which is used as a covariate, against the birth date."""
    study = build_standard_study(spark, folder)
    cases_df = cases.severe_cases(study.labelled, study.rule.days)
    return case_audit.check_recorded_ages(cases_df, study.tables["persons"])


def severity_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cases supported by each combination of record sources."""
    study = build_standard_study(spark, folder)
    return case_audit.source_overlap(study.labelled, study.rule.days)


def severe_concept_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cases each severe master concept supports and those that depend on it alone."""
    study = build_standard_study(spark, folder)
    labelled_df = label_records(study.records, study.master_lookup)
    return case_audit.concept_contribution(
        labelled_df, study.tables["concept_sets"], study.rule
    )


def phenome_wide_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count severe cases for every condition concept to identify candidate phenotypes."""
    study = build_standard_study(spark, folder)
    return record_reports.compute_phenome_wide_counts(
        study.conditions,
        filter_severe_records(study.labelled),
        study.tables["concept_hierarchy"],
        study.cohort,
        study.rule.days,
    )


def record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split records into accepted and quarantined sets and count them by validation result."""
    return validate_records(
        build_standard_study(spark, folder), new_scratch_folder(spark, "validation")
    )


def approx_concept_person_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct person count per concept, as a guide when drafting concept sets."""
    study = build_standard_study(spark, folder)
    return record_reports.estimate_concept_person_counts(
        study.records, study.tables["concept_hierarchy"]
    )


def heavy_record_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs with 1% or more of a record table's rows, suggesting merged or placeholder persons."""
    return record_reports.find_heavy_hitters(
        build_standard_study(spark, folder).records
    )


def severity_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each person's risk of a first severe event in 2019 or later from earlier records."""
    study = build_standard_study(spark, folder)
    at_risk_df = risk.select_persons_at_risk(
        study.eligible, filter_severe_records(study.labelled), RISK_CUTOFF
    )
    return risk.predict_risk(at_risk_df, study.records, RISK_CUTOFF)
