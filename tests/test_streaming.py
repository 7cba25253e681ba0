"""Tests for streaming jobs with incremental input, mid-batch failures and restarts."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortloom.functions.call_columns import format_calls
from cohortloom.queries import streams_sql
from cohortloom.queries.publishing_sql import WGS_QC
from cohortloom.sources import versioned
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.versioned import VersionedTable
from cohortloom.streaming import records
from cohortloom.streaming.variants import follow_wgs
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql

STREAMED_TABLES = [*(domain.table for domain in DOMAINS.values()), "wgs_variants"]
N_DELIVERIES = 3


@pytest.fixture
def live_study(study, tmp_path):
    """Return the study with its streaming sources pointed at empty directories."""
    for name in STREAMED_TABLES:
        (tmp_path / name).mkdir()
    return replace(
        study,
        tables=study.tables.replacing(
            **{n: str(tmp_path / n) for n in STREAMED_TABLES}
        ),
    )


@pytest.fixture
def deliver(awkward_folder, tmp_path):
    def write_source_files(*file_indices: int) -> None:
        for name in STREAMED_TABLES:
            table = pq.read_table(f"{awkward_folder}/{name}.parquet")
            for index in file_indices:
                path = tmp_path / name / f"{index}.parquet"
                pq.write_table(
                    table.take(list(range(index, len(table), N_DELIVERIES))), path
                )
                # Backdate later files so their mtimes are years earlier than the first file's.
                os.utime(path, (0, 1.7e9 - index * 1e8))

    return write_source_files


def test_events_are_appended_exactly_once_on_batch_replay(
    live_study, deliver, awkward_folder, tmp_path
):
    state_dir = str(tmp_path / "state")
    assert records.follow_severe_events(live_study, state_dir).isEmpty()
    deliver(0)
    records.follow_severe_events(live_study, state_dir)
    # Clear the commit log so the batch is replayed, simulating a crash just before the commit.
    for entry in Path(state_dir, "checkpoints", "events", "commits").iterdir():
        entry.unlink()
    deliver(1, 2)
    result = records.follow_severe_events(live_study, state_dir, batch_files=1)
    assert_same_table(result, run_sql(awkward_folder, streams_sql.STREAM_SEVERE_EVENTS))
    assert (
        "RocksDB"
        in Path(state_dir, "checkpoints", "events", "offsets", "0").read_text()
    )
    assert "RocksDB" not in str(live_study.spark.conf.getAll)


@pytest.mark.parametrize(
    ("follow", "stops_before", "sql"),
    [
        (records.follow_severe_cases, "cases", streams_sql.STREAM_SEVERE_CASES),
        (records.follow_cohort_counts, "counts", streams_sql.STREAM_COHORT_COUNTS),
        (
            records.follow_weekly_counts,
            "weeks",
            streams_sql.STREAM_WEEKLY_PHENOTYPE_COUNTS,
        ),
        (follow_wgs, "tally", streams_sql.STREAM_WGS_QC),
    ],
    ids=["cases", "cohort", "weeks", "variants"],
)
def test_stream_matches_batch_result_after_mid_batch_failure(
    live_study,
    deliver,
    awkward_folder,
    tmp_path,
    monkeypatch,
    follow,
    stops_before,
    sql,
):
    state_dir = str(tmp_path / "state")
    original_commit = VersionedTable.commit

    def fail_on_target_commit(table: VersionedTable, *args, **kwargs) -> None:
        if table.folder.endswith(f"/{stops_before}"):
            raise RuntimeError("stopped for the test")
        original_commit(table, *args, **kwargs)

    follow(live_study, state_dir)
    deliver(0)
    follow(live_study, state_dir)
    deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", fail_on_target_commit)
        follow(live_study, state_dir, batch_files=1)
    assert_same_table(
        follow(live_study, state_dir, batch_files=1), run_sql(awkward_folder, sql)
    )


def test_variant_stream_keeps_initial_samples_after_restart(
    live_study, deliver, awkward_folder, tmp_path
):
    state_dir = tmp_path / "state"
    tables = live_study.tables
    deliver(0)
    follow_wgs(live_study, str(state_dir))
    initial_mtime = (state_dir / "samples.psam").stat().st_mtime_ns
    deliver(1, 2)
    subset_tables = tables.replacing(persons=tables["persons"].where("id > 100"))
    follow_wgs(replace(live_study, tables=subset_tables), str(state_dir))

    expected = run_sql(awkward_folder, WGS_QC)
    calls = format_calls("bed_record", len(expected["calls"][0].as_py()))
    published_df = tables.spark.read.parquet(str(state_dir / "variants")).withColumn(
        "calls", calls
    )
    actual_df = published_df.withColumn("chr", published_df.chr.cast("string"))
    assert_same_table(actual_df.select(expected.column_names), expected)
    assert (state_dir / "samples.psam").stat().st_mtime_ns == initial_mtime


def test_two_streaming_jobs_can_share_state_dir(study, awkward_folder, tmp_path):
    records.follow_severe_events(study, str(tmp_path))
    cases_df = records.follow_severe_cases(study, str(tmp_path))
    assert_same_table(
        cases_df, run_sql(awkward_folder, streams_sql.STREAM_SEVERE_CASES)
    )


def test_upserts_replace_by_key_are_idempotent_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    table = VersionedTable(
        spark, str(tmp_path), key=["id"], bucket_by=["id"], n_buckets=1
    )
    commits = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d")],
        [(1, "e"), (3, "f"), (3, "f")],
        [(2, "g")],
    ]
    for batch_id, rows in enumerate(commits):
        for _ in range(2):
            table.commit(
                spark.createDataFrame(rows, "id int, value string"), f"batch-{batch_id}"
            )
    assert table.version == 4
    assert collect_sorted_rows(table.read()) == [(1, "e"), (2, "g"), (3, "f"), (3, "f")]
    assert collect_sorted_rows(table.read(version=2)) == [(1, "d"), (2, "c")]
    assert collect_sorted_rows(table.touched_rows()) == [(2, "g")]


def test_small_commits_read_and_compact_only_affected_bucket(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), bucket_by=["id"])
    table.commit(spark.range(1000).selectExpr("id", "0 AS load"))
    initial_files = set(table.read().inputFiles())
    for load in range(1, 22):
        table.commit(spark.range(7, 8, 1, 1).selectExpr("id", f"{load} AS load"))
    (bucket,) = table.touched_buckets
    assert collect_sorted_rows(table.touched_rows()) == [
        (7, load) for load in range(22)
    ]
    files_read = table.touched_rows().inputFiles()
    assert len(files_read) <= versioned.MAX_PARTS and all(
        f"/{bucket}/" in path for path in files_read
    )
    assert all(
        f"/{bucket}/" in path for path in initial_files ^ set(table.read().inputFiles())
    )
    assert table.read().count() == 1021
