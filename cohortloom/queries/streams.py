"""Streaming jobs, each run from empty state over all available input files."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.queries import build_standard_study
from cohortloom.session import new_scratch_folder
from cohortloom.streaming import records, variants


def stream_severe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the table of distinct severe events as records arrive."""
    state_folder = new_scratch_folder(spark, "severe-events")
    return records.follow_severe_events(
        build_standard_study(spark, folder), state_folder
    )


def stream_severe_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update cases as condition records and severe events arrive in any order."""
    state_folder = new_scratch_folder(spark, "severe-cases")
    return records.follow_severe_cases(
        build_standard_study(spark, folder), state_folder
    )


def stream_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update case, exclusion and control counts per ancestry group."""
    state_folder = new_scratch_folder(spark, "cohort-counts")
    return records.follow_cohort_counts(
        build_standard_study(spark, folder), state_folder
    )


def stream_weekly_phenotype_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update weekly counts of total and late-arriving records per phenotype."""
    state_folder = new_scratch_folder(spark, "weekly-counts")
    return records.follow_weekly_counts(
        build_standard_study(spark, folder), state_folder
    )


def stream_wgs_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Filter and publish WGS variants as files arrive, and return counts per chromosome."""
    return variants.follow_wgs(
        build_standard_study(spark, folder), new_scratch_folder(spark, "wgs-stream")
    )
