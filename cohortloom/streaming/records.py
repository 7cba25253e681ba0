"""Incrementally update study tables from streaming health records.

Jobs whose results can change with late-arriving records keep a pre-aggregated log of their input.
Each micro-batch is appended to the log, and only the affected persons or weeks are recomputed, with
the same operators as a batch run. Results are therefore independent of arrival order and batch
boundaries. ``batch_files`` limits the files per table in each micro-batch. Of the log's
``n_buckets`` buckets, a micro-batch reads only those it affects.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import named, add_days
from cohortloom.operators import cases
from cohortloom.operators.cohort import with_phenotypes
from cohortloom.operators.cohort_reports import status_counts
from cohortloom.operators.records import (
    label_records,
    filter_phenotype_records,
    union_record_tables,
)
from cohortloom.operators.severity import severe_events
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.versioned import N_BUCKETS, VersionedTable
from cohortloom.streaming.runner import append_stream_to_table, update_table_from_stream
from cohortloom.study import Study

LATE_AFTER_DAYS = 7

_PERSON_KEY = ["person_id"]


def follow_severe_events(
    study: Study, folder: str, batch_files: int | None = None
) -> DataFrame:
    """Append each severe event exactly once, even if its record is duplicated or arrives late."""
    events = severe_events(_read_record_stream(study, batch_files))
    return append_stream_to_table(events, f"{folder}/events")


def follow_severe_cases(
    study: Study,
    folder: str,
    batch_files: int | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Upsert severe cases, whether the phenotype record or the severe event arrives first."""
    open_table = partial(
        VersionedTable, study.spark, bucket_by=_PERSON_KEY, n_buckets=n_buckets
    )
    evidence = open_table(f"{folder}/evidence")
    case_table = open_table(f"{folder}/cases", [*_PERSON_KEY, "phenotype"])
    event_key = ["person_id", "source", "set_name", "time"]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        evidence.commit(
            batch_df.groupBy(*event_key).agg(*named(age="min(age)")), batch_id
        )
        case_table.commit(
            cases.severe_cases(evidence.touched_rows(), study.rule.days), batch_id
        )

    stream = (
        _read_record_stream(study, batch_files)
        .where("time IS NOT NULL")
        .select(*event_key, "age")
    )
    return update_table_from_stream(case_table, stream, process_batch)


def follow_cohort_counts(
    study: Study,
    folder: str,
    batch_files: int | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Maintain each cohort member's status and publish counts per group after each micro-batch.

    Subtotals are stored per person bucket, so only the affected buckets need to be recounted.
    """
    open_table = partial(
        VersionedTable, study.spark, bucket_by=_PERSON_KEY, n_buckets=n_buckets
    )
    timeline = open_table(f"{folder}/status_timeline")
    statuses = open_table(f"{folder}/statuses", _PERSON_KEY)
    subtotals = VersionedTable(
        study.spark, f"{folder}/subtotals", key=["person_bucket"]
    )
    counts = VersionedTable(study.spark, f"{folder}/counts")
    phenotypes = study.rule.phenotypes

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        timeline.commit(cases.build_timeline(batch_df), batch_id)
        members = study.groups
        if statuses.version > 0:
            members = members.join(timeline.latest_keys(), "person_id", "left_semi")
        outcomes = cases.severe_outcomes(timeline.touched_rows(), study.rule)
        statuses.commit(with_phenotypes(members, outcomes, phenotypes), batch_id)
        bucket_rows = statuses.read(buckets=statuses.touched_buckets)
        bucket_rows = bucket_rows.withColumn("person_bucket", statuses.bucket)
        subtotals.commit(
            status_counts(bucket_rows, phenotypes, "person_bucket"), batch_id
        )
        total_aggs = named(
            **{name: f"sum({name})" for name in ("n_cases", "n_excluded", "n_controls")}
        )
        totals = (
            subtotals.read().groupBy("phenotype", "superpopulation").agg(*total_aggs)
        )
        counts.commit(totals, batch_id, replace_all=True)

    stream = _read_record_stream(study, batch_files).select(
        "person_id", "set_name", "time", "age"
    )
    return update_table_from_stream(counts, stream, process_batch)


def follow_weekly_counts(
    study: Study,
    folder: str,
    batch_files: int | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Maintain counts of records, persons and late records per phenotype and event-time week."""
    week_key = ["phenotype", "week_start"]
    open_table = partial(
        VersionedTable, study.spark, bucket_by=week_key, n_buckets=n_buckets
    )
    person_weeks = open_table(f"{folder}/person_weeks")
    weekly_counts = open_table(f"{folder}/weeks", week_key)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        person_aggs = named(n_records="count(*)", n_late="count_if(is_late)")
        person_weeks.commit(
            batch_df.groupBy(*week_key, "person_id").agg(*person_aggs), batch_id
        )
        weekly_aggs = named(
            n_records="sum(n_records)",
            n_persons="count(DISTINCT person_id)",
            n_late="sum(n_late)",
        )
        weekly_counts.commit(
            person_weeks.touched_rows().groupBy(*week_key).agg(*weekly_aggs), batch_id
        )

    stream = (
        filter_phenotype_records(_read_record_stream(study, batch_files, ["condition"]))
        .where("time <= loaded_at")
        .selectExpr(
            "set_name AS phenotype",
            "trunc(CAST(time AS date), 'week') AS week_start",
            "person_id",
            f"loaded_at > {add_days('time', LATE_AFTER_DAYS)} AS is_late",
        )
    )
    return update_table_from_stream(weekly_counts, stream, process_batch)


def _read_record_stream(
    study: Study, batch_files: int | None, sources: Sequence[str] = tuple(DOMAINS)
) -> DataFrame:
    """Stream labelled severe events and phenotype records from the record tables."""
    records = union_record_tables(
        partial(study.tables.stream, batch_files=batch_files), sources
    )
    return label_records(records, study.lookup)
