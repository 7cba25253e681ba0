"""Tests for physical plans and for code paths triggered only by large or skewed data."""

import re
import subprocess
import sys
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cohortloom.operators import broadcasting, case_audit
from cohortloom.operators.cases import severe_cases
from cohortloom.operators.numbering import (
    add_row_number_by_bucket,
    sort_and_add_row_number,
)
from cohortloom.operators.salting import SkewAwareLookup, join_salted
from cohortloom.plans.analysis import estimate_group_effects
from cohortloom.queries import (
    association,
    association_sql,
    cohort,
    cohort_sql,
    genotypes,
    genotypes_sql,
    publishing,
    publishing_sql,
    records,
    records_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
)
from cohortloom.session import (
    broadcast_object,
    run_concurrently,
    get_checkpoint_folder,
    get_task_slots,
)
from cohortloom.settings import QcThresholds
from cohortloom.sources import assembly
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture
def plan_of(capsys, with_setting):
    with_setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_covariates_scan_each_record_table_once_with_concept_filter_pushdown(
    study, plan_of
):
    plan = plan_of(study.covariates)
    scans = [line for line in plan.splitlines() if "_occurrences.parquet" in line]
    assert len(scans) == 4
    assert all(
        re.search(r"PushedFilters: .*In\(\w+_concept_id", scan) for scan in scans
    )
    assert not any("concept_name" in scan or "loaded_at" in scan for scan in scans)


def test_record_plans_avoid_cross_joins_and_single_partition_shuffles(study, plan_of):
    for df in (study.covariates, severe_cases(study.labelled, 7)):
        assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(df))


def test_variant_qc_and_regression_do_not_shuffle(study, plan_of, with_setting):
    with_setting("spark.sql.files.maxPartitionBytes", "200")
    filtered = [
        data.packed(["variant_no"])
        for data in (study.filtered_wgs, study.filtered_array)
    ]
    for df in (*filtered, estimate_group_effects(study)):
        plan = plan_of(df)
        assert "Exchange" not in plan and plan.count("MapInArrow") == 1
        assert re.search(r"PushedFilters: .*In\(chr", plan)


def test_regression_scan_has_multiple_partitions_per_task_slot(
    spark, study, with_setting
):
    with_setting("spark.sql.files.openCostInBytes", "1")
    assert estimate_group_effects(study).rdd.getNumPartitions() >= 3 * get_task_slots(
        spark
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cohort.covariate_table, cohort_sql.COVARIATE_TABLE),
        (records.record_validation, records_sql.RECORD_VALIDATION),
        (records.phenome_wide_case_counts, records_sql.PHENOME_WIDE_CASE_COUNTS),
        (genotypes.array_wgs_concordance, genotypes_sql.ARRAY_WGS_CONCORDANCE),
        (publishing.array_qc, publishing_sql.ARRAY_QC),
        (structure.ld_pairs, structure_sql.LD_PAIRS),
        (association.trend_association, association_sql.TREND_ASSOCIATION),
        (streams.stream_severe_events, streams_sql.STREAM_SEVERE_EVENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_with_broadcast_disabled(
    spark, awkward_folder, with_setting, many_partitions, monkeypatch, query, sql
):
    monkeypatch.setattr(broadcasting, "BROADCAST_BYTES", 0)
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_table(query(spark, awkward_folder), run_sql(awkward_folder, sql))


def test_results_match_when_broadcast_rows_are_staged_to_file(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(broadcasting, "INLINE_ROWS", 0)
    for query, sql in [
        (records.severe_cases, records_sql.SEVERE_CASES),
        (genotypes.array_wgs_concordance, genotypes_sql.ARRAY_WGS_CONCORDANCE),
    ]:
        assert_same_table(query(spark, awkward_folder), run_sql(awkward_folder, sql))


def test_case_evidence_matches_when_skewed_days_are_split(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(case_audit, "CROWDED_DAY", 2)
    expected = run_sql(awkward_folder, records_sql.CASE_EVIDENCE)
    assert_same_table(records.case_evidence(spark, awkward_folder), expected)


def test_salted_join_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(90).selectExpr("IF(id < 60, 0, id) AS key", "id AS a")
    right_df = spark.range(80).selectExpr("IF(id < 40, 0, id) AS key", "id AS b")
    joined_df = join_salted(left_df, right_df, ["key"], slice_rows=10)
    assert_same_table(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.select("key", F.spark_partition_id())
        .where("key = 0")
        .distinct()
        .count()
        > 1
    )


def test_large_lookup_avoids_collect_and_distributes_hot_and_null_keys(
    spark, with_setting, many_partitions, monkeypatch
):
    monkeypatch.setattr(broadcasting, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(type(spark.range(0)), "toArrow", None)
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    skewed_df = spark.range(900).selectExpr(
        "decode(id % 3, 0, 7, 1, NULL, id) AS key", "id"
    )
    joined_df = SkewAwareLookup(lookup_df, "key").join(skewed_df, "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 300
    )
    assert broadcasting.broadcast_if_small(lookup_df).count() == 300


def test_collect_if_small_rejects_oversized_rows(spark):
    def make_text_df(n_bytes: int):
        return spark.range(3).selectExpr(
            "id", f"array(struct(repeat('x', {n_bytes}))) AS texts"
        )

    assert broadcasting.collect_if_small(make_text_df(10)).column_names == [
        "id",
        "texts",
    ]
    assert broadcasting.collect_if_small(make_text_df(1000)) is None


def test_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    df = (
        spark.range(200)
        .selectExpr("id * id * id - 50 AS key", "id % 2 AS side")
        .repartition(5)
    )
    global_df = sort_and_add_row_number(df, "number", ["key"])
    assert [row[-1] for row in collect_sorted_rows(global_df)] == list(range(200))
    by_side_df = add_row_number_by_bucket(
        df, "number", "floor(key / 99999)", ["key"], ["side"]
    )
    assert [row[-1] for row in collect_sorted_rows(by_side_df)] == [
        i // 2 for i in range(200)
    ]


def test_output_excludes_parts_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write_parts = assembly._write_parts

    def fail_once(staging, batches):
        parts = list(original_write_parts(staging, batches))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")
        return parts

    monkeypatch.setattr(assembly, "_write_parts", fail_once)
    lines_df = spark.range(0, 100, 1, 4).selectExpr(
        "0 AS file_no", "concat(id, ' ') AS data"
    )
    assert assembly.write_files({str(tmp_path / "numbers"): b""}, lines_df) == [100]
    assert (tmp_path / "numbers").read_text().split() == [str(i) for i in range(100)]
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def set_and_read(value: str) -> str:
        sc.setLocalProperty("owner", value)
        barrier.wait(timeout=30)
        return sc.getLocalProperty("owner")

    assert run_concurrently(
        spark, lambda: set_and_read("a"), lambda: set_and_read("b")
    ) == ["a", "b"]


def test_broadcast_object_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_object(spark, QcThresholds(min_maf=0.25))
    script = (
        f"import pickle; print(pickle.load(open({broadcast._path!r}, 'rb')).min_maf)"
    )
    assert (
        subprocess.check_output([sys.executable, "-I", "-c", script], cwd=tmp_path)
        == b"0.25\n"
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))
