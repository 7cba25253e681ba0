"""Tests for loading and validating input tables, source text files and settings."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortloom.errors import InputError, SettingsError
from cohortloom.operators.design import build_design_table
from cohortloom.operators.samples import SampleAxis
from cohortloom.plans.analysis import write_design_tables
from cohortloom.plans.covariates import publish_covariates
from cohortloom.plans.imports import import_ancestry, validate_records
from cohortloom.plans.study_run import RunConfig
from cohortloom.settings import AnalysisSettings, CaseRule, QcThresholds
from cohortloom.sources.concept_sets import default_concept_sets
from cohortloom.sources.tables import Tables
from cohortloom.sources.text import TSV_OPTIONS, read_sample_ids
from cohortloom.sources.tsv import read_tsv
from tests.comparing import assert_same_table, sort_rows, collect_sorted_rows
from tests.made_up import frame, make_person, make_study


def test_validation_reports_missing_table_missing_column_and_wrong_type(
    spark, study, tmp_path
):
    persons = study.tables["persons"]
    persons.drop("has_ehr_data").write.parquet(str(tmp_path / "persons.parquet"))
    tables = Tables.in_folder(spark, str(tmp_path))
    with pytest.raises(InputError, match="persons lacks the column.* has_ehr_data"):
        tables.check("persons")
    with pytest.raises(InputError, match="wgs_samples is missing"):
        tables.check("wgs_samples")
    with pytest.raises(InputError, match="persons.id has type string"):
        tables.replacing(persons=persons.withColumn("id", F.lit("7"))).check("persons")
    with pytest.raises(InputError, match="unknown input table"):
        tables.replacing(people=persons)


def test_ignores_hidden_directories_inside_table(spark, study, tmp_path):
    table_path = tmp_path / "_inputs" / "persons.parquet"
    study.tables["persons"].write.parquet(str(table_path))
    (table_path / "_temporary").mkdir()
    (table_path / "_temporary" / "leftover").write_text("not Parquet")
    tables = Tables.in_folder(spark, str(table_path.parent))
    assert_same_table(tables["persons"], study.tables["persons"])


def test_normalizes_catalog_table_column_case_types_and_time_zone(spark, with_setting):
    with_setting("spark.sql.session.timeZone", "America/New_York")
    spark.sql(
        """SELECT 7 AS PERSON_ID, 5 AS condition_concept_id, 'x' AS T_DISP_standard_concept_name,
                  60D AS age_at_occurrence, 'unused' AS other,
                  TIMESTAMP '2021-03-14 02:30:00.000001Z' AS condition_start_datetime"""
    ).createOrReplaceTempView("conditions_view")
    tables = Tables(spark, {"condition_occurrences": "table:conditions_view"})
    expected_utc = datetime(2021, 3, 14, 2, 30, 0, 1)
    assert collect_sorted_rows(tables["condition_occurrences"]) == [
        (7, 5, "x", 60, expected_utc)
    ]


def test_concept_hierarchy_unions_per_domain_tables(spark):
    domain_tables = {
        "condition_hierarchy": frame(spark, "condition_hierarchy", [(1, 2)]),
        "procedure_hierarchy": frame(spark, "procedure_hierarchy", [(3, 4)]),
    }
    hierarchy = Tables(spark, domain_tables)["concept_hierarchy"]
    assert collect_sorted_rows(hierarchy) == [(1, 2, "condition"), (3, 4, "procedure")]


def test_default_concept_sets_match_study_concept_sets(spark, given_folder):
    expected = Tables.in_folder(spark, given_folder)["concept_sets"]
    assert_same_table(default_concept_sets(spark), expected)
    assert_same_table(Tables(spark, {})["concept_sets"], expected)


def test_ancestry_import_resolves_columns_by_name_and_quarantines_invalid_ids(
    spark, tmp_path
):
    # Synthetic rows, some deliberately malformed.
    lines = [
        "ancestry_pred\tpca.features\tresearch_id",
        "eur\t[1]\t1",
        "afr \t[2]\t1",
        "NA\t\t2",
    ]
    lines += ['""\t\t3', "eas\t\tabc", "sas\t\t4.5", "amr\t\tNA"]
    path = tmp_path / "ancestry.tsv"
    path.write_text("\r\n".join(lines))
    imported_df = import_ancestry(spark, str(path), str(tmp_path))
    assert collect_sorted_rows(imported_df) == [
        (1, "AFR ", 2),
        (1, "EUR", 2),
        (2, None, 1),
        (3, None, 1),
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "ancestry_lines.parquet")
    )
    assert collect_sorted_rows(quarantined_df.select("research_id")) == [
        (None,),
        ("4.5",),
        ("abc",),
    ]
    assert (
        Tables(spark, {"ancestry_predictions": str(path)})[
            "ancestry_predictions"
        ].count()
        == 4
    )

    path.write_text("research_id\tprediction\n1\teur\n")
    with pytest.raises(InputError, match="lacks the column.* ancestry_pred"):
        import_ancestry(spark, str(path), str(tmp_path / "again"))


@pytest.fixture(params=[9, 1 << 20], ids=["many splits", "one split"])
def any_splits(request, with_setting):
    with_setting("spark.sql.files.maxPartitionBytes", request.param)


def test_reads_mixed_line_endings_inside_and_outside_quotes(
    spark, tmp_path, any_splits
):
    path = tmp_path / "mixed.tsv"
    lines = ["\ufeffid\tvalue\r\n", "1\teur\n", "2\tafr\r\n\r\n", '3\t5" tall\n', "4\n"]
    lines += ['5\t"a\n\n6\tb""\r\n""\n"\r\n', '"7\n"\t"\n"\n', "8\tamr"]
    path.write_bytes("".join(lines).encode())
    expected = [("1", "eur"), ("2", "afr"), ("3", '5" tall'), ("4", None)]
    expected += [("5", 'a\n\n6\tb"\r\n"\n'), ("7\n", "\n"), ("8", "amr")]
    assert (
        collect_sorted_rows(read_tsv(spark, str(path)).select("id", "value"))
        == expected
    )


def test_rejects_unterminated_quote(spark, tmp_path):
    (tmp_path / "open.tsv").write_text('id\tvalue\n1\t"eur\n2\tafr\n')
    with pytest.raises(InputError, match="record 2 is never closed"):
        read_tsv(spark, str(tmp_path / "open.tsv"))


def test_publish_covariates_counts_and_quarantines_invalid_ancestry_ids(
    spark, study, tmp_path
):
    (tmp_path / "a.tsv").write_text(
        "research_id\tancestry_pred\n1\teur\nabc\tafr\n\tamr\n"
    )
    tables = study.tables.replacing(ancestry_predictions=str(tmp_path / "a.tsv"))
    output = publish_covariates(replace(study, tables=tables), str(tmp_path))
    assert [
        output.record()[name] for name in ("n_rows", "n_rejected_ancestry_lines")
    ] == [1, 2]
    assert collect_sorted_rows(spark.read.parquet(output.path("quarantine"))) == [
        (None, "amr"),
        ("abc", "afr"),
    ]


def test_long_group_names_with_common_prefix_do_not_collide(spark, tmp_path):
    ancestry_rows = [
        (person_id, None, "群" * 30 + str(person_id)) for person_id in (1, 2)
    ]
    study = make_study(
        spark,
        persons=[make_person(1), make_person(2)],
        ancestry_predictions=ancestry_rows,
    )
    write_design_tables(study, str(tmp_path / "design"))
    assert len(list(tmp_path.glob("design/group=*"))) == 2


def test_genotype_scan_settings_do_not_affect_other_scans(spark, study):
    def get_rows_per_batch(table_name: str) -> int:
        scan = (
            study.tables[table_name]
            ._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
        )
        return -(-study.tables[table_name].count() // scan.executeColumnar().count())

    original_conf = spark.conf.getAll
    study.filtered_wgs.counts().count()
    assert spark.conf.getAll == original_conf
    assert (
        get_rows_per_batch("wgs_variants")
        <= 32
        < get_rows_per_batch("condition_occurrences")
    )


def test_tsv_round_trip_preserves_tabs_quotes_newlines_and_unicode(
    spark, tmp_path, any_splits
):
    values = ["a\tb", '"', 'x"y', '""', "a\nb", "a\r\nb", "\r"]
    values += [" é😀 ", "\\", '\\"', "#x", "na", None]
    rows = [(str(i), value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, value string").coalesce(1)
    df.write.options(**TSV_OPTIONS).csv(str(tmp_path / "text"), header=True)
    assert collect_sorted_rows(read_tsv(spark, str(tmp_path / "text"))) == sort_rows(
        rows
    )


def test_large_tsv_without_multiline_fields_is_splittable(
    spark, tmp_path, with_setting
):
    with_setting("spark.sql.files.maxPartitionBytes", "2000")
    path = tmp_path / "large.tsv"
    path.write_text("id\tvalue\n" + "".join(f'{i}\t"a\t""b"""\n' for i in range(500)))
    df = read_tsv(spark, str(path))
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(df) == sort_rows((str(i), 'a\t"b"') for i in range(500))


def test_read_sample_ids_removes_duplicates(spark, tmp_path):
    (tmp_path / "iids.txt").write_text("5\n-3\n5\n\n")
    assert collect_sorted_rows(read_sample_ids(spark, str(tmp_path / "iids.txt"))) == [
        (-3,),
        (5,),
    ]


def test_rejects_non_contiguous_sample_indices(spark):
    with pytest.raises(InputError, match="sample_idx"):
        SampleAxis(frame(spark, "wgs_samples", [(1, 0, 1, None), (2, 2, 1, None)]))


def test_accepted_records_are_valid_input_and_quarantined_records_have_reason(
    spark, study, tmp_path
):
    validate_records(study, str(tmp_path))
    table_name = "visit_occurrences"
    accepted_df = study.tables.replacing(
        **{table_name: f"{tmp_path}/{table_name}/accepted=true"}
    )[table_name]
    quarantined_df = spark.read.parquet(f"{tmp_path}/{table_name}/accepted=false")
    assert quarantined_df.where("verdict = 'ok' OR verdict IS NULL").isEmpty()
    assert accepted_df.where(
        "person_id IS NULL OR visit_start_datetime > loaded_at"
    ).isEmpty()
    assert_same_table(
        accepted_df.union(quarantined_df.drop("verdict")), study.tables[table_name]
    )


def test_design_table_follows_settings_and_reports_unknown_columns(study):
    settings = AnalysisSettings(
        "PNEUMONIA", ("AGE_x_AGE_x_AGE", "AGE"), group_by="SEX_AT_BIRTH"
    )
    design = build_design_table(study.covariates, settings).toPandas()
    assert list(design) == [
        "FID",
        "IID",
        "SEX_AT_BIRTH",
        "PNEUMONIA",
        "AGE_x_AGE_x_AGE",
        "AGE",
    ]
    assert design.IID.is_unique and (design.AGE_x_AGE_x_AGE == design.AGE**3).all()
    with pytest.raises(SettingsError, match="no column MEASLES, HEIGHT"):
        build_design_table(
            study.covariates, AnalysisSettings("MEASLES", ("AGE_x_HEIGHT",))
        )


@pytest.mark.parametrize(
    "make",
    [
        lambda: CaseRule(days=-1),
        lambda: CaseRule(days=1.5),
        lambda: CaseRule(phenotypes=("FLU", "flu")),
        lambda: CaseRule(phenotypes=("Age",)),
        lambda: CaseRule(phenotypes=("a'b",)),
        lambda: CaseRule(phenotypes="FLU"),
        lambda: QcThresholds(min_maf=0.6),
        lambda: QcThresholds(max_missing=float("nan")),
        lambda: AnalysisSettings(n_components=0),
        lambda: RunConfig.from_json({"inputs": {}}),
        lambda: RunConfig.from_json(
            {"inputs": {}, "output_root": "x", "limits": {"maf": 0.1}}
        ),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(SettingsError):
        make()


def test_example_config_matches_defaults():
    example_path = Path(__file__).parents[1] / "examples" / "run.json"
    config = RunConfig.from_json(json.loads(example_path.read_text()))
    assert config.rule == CaseRule(as_of=date(2024, 1, 1))
    assert (config.limits, config.analysis) == (QcThresholds(), AnalysisSettings())
