"""Tests for published outputs, reruns, failure recovery and invalid configuration."""

import json
import os
import shutil
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyarrow import fs
from pyspark import TaskContext

from cohortloom import cli
from cohortloom.errors import InputError, NotPublishedError
from cohortloom.functions.call_columns import format_calls
from cohortloom.plans import genotype_sets
from cohortloom.plans.covariates import CovariateStore, covariates_output
from cohortloom.plans.genotype_sets import (
    array_output,
    publish_array,
    publish_wgs,
    read_genotype_sets,
    wgs_output,
)
from cohortloom.plans.handoff import write_handoff
from cohortloom.plans.inventory import build_inventory
from cohortloom.plans.study_run import RunConfig, StudyRun
from cohortloom.queries import build_standard_study
from cohortloom.queries.cohort_sql import COVARIATE_TABLE, ELIGIBLE_PERSONS
from cohortloom.queries.genotypes_sql import KEPT_SAMPLE_SHEETS
from cohortloom.queries.publishing import build_standard_run_config
from cohortloom.queries.publishing_sql import ARRAY_QC, PUBLISH_STUDY_INPUTS, WGS_QC
from cohortloom.settings import AUTOSOMES, AnalysisSettings, QcThresholds
from cohortloom.sources import bed, files, pgen, shards
from cohortloom.sources.publication import Output
from cohortloom.sources.records_by_line import GenotypeTables
from tests.comparing import assert_same_table, run_sql


class SimulatedCrash(Exception):
    """Raised to simulate a driver crash partway through an operation."""


@pytest.fixture(scope="module")
def finished(spark, awkward_folder, tmp_path_factory) -> RunConfig:
    workspace = tmp_path_factory.mktemp("run")
    config = build_standard_run_config(
        build_standard_study(spark, awkward_folder), str(workspace)
    )
    StudyRun(spark, config).publish_all()
    return config


@pytest.fixture
def copied(finished, tmp_path) -> RunConfig:
    """Return a config pointing to a per-test copy of the completed run's outputs."""
    root = shutil.copytree(finished.output_root, tmp_path / "root")
    return replace(finished, output_root=str(root))


def test_covariate_files_match_covariate_table(finished, awkward_folder):
    folder = Path(finished.output_root) / "covariates"
    expected = run_sql(awkward_folder, COVARIATE_TABLE).to_pylist()
    actual = pd.read_csv(
        folder / "covariates.tsv", sep="\t", dtype=str, keep_default_na=False
    )
    text_rows = [
        ["NA" if cell is None else str(cell) for cell in row.values()]
        for row in expected
    ]
    assert list(actual) == list(expected[0])
    assert sorted(actual.values.tolist()) == sorted(text_rows)
    assert (folder / "iids.txt").read_text().splitlines() == actual.IID.tolist()

    ids = pd.read_parquet(f"{awkward_folder}/ancestry_predictions.parquet").research_id
    metadata = covariates_output(finished.output_root).record()
    assert metadata["n_repeated_ancestry_ids"] == (ids.value_counts() > 1).sum()


def test_sample_sheets_follow_call_order_and_use_iid_as_fid(finished, awkward_folder):
    root = Path(finished.output_root)
    samples = run_sql(awkward_folder, KEPT_SAMPLE_SHEETS).sort_by("new_idx").to_pylist()
    fam_template = "{iid}\t{iid}\t{father}\t{mother}\t{sex}\t{pheno}"
    fam = [fam_template.format(**s) for s in samples if s["dataset"] == "array"]
    psam = [
        f"{s['iid']}\t{s['iid']}\t{s['sex'] or 'NA'}"
        for s in samples
        if s["dataset"] == "wgs"
    ]
    assert (
        root / "array_genotypes" / "arrays.qced.fam"
    ).read_text().splitlines() == fam
    for chromosome in AUTOSOMES:
        psam_path = root / "imputed_genotypes" / f"chr{chromosome}.qced.psam"
        assert psam_path.read_text().splitlines() == ["#FID\tIID\tSEX", *psam]
    assert array_output(finished.output_root).record()["n_set_aside"] == 30


def test_handoff_includes_settings_and_requires_all_files(spark, copied, tmp_path):
    with pytest.raises(NotPublishedError, match="arrays.qced lacks .bed, .bim"):
        write_handoff(copied.output_root, AnalysisSettings())
    minimal_config = {"inputs": copied.inputs, "output_root": copied.output_root}
    (tmp_path / "run.json").write_text(json.dumps(minimal_config))
    assert cli.main(["run", f"{tmp_path}/run.json"]) == 0
    handoff = json.loads(Path(copied.output_root, "handoff.json").read_text())
    paths = [
        handoff["gwas.covariates_file"],
        *map(handoff["gwas.genotypes"].get, bed.EXTENSIONS),
    ]
    paths += [
        entry[ext]
        for entry in handoff["gwas.imputed_genotypes"]
        for ext in shards.ENDINGS
    ]
    assert all(Path(path).is_file() for path in paths)
    assert handoff["gwas.covariates"] == [
        "AGE",
        "SEX_AT_BIRTH",
        "AGE_x_AGE",
        "AGE_x_SEX_AT_BIRTH",
    ]
    assert [
        handoff[f"gwas.{name}"] for name in ("npcs", "maf", "loco_pca", "finemap")
    ] == [
        "20",
        "0.005",
        "true",
        "false",
    ]
    assert [entry["chr"] for entry in handoff["gwas.imputed_genotypes"]] == list(
        AUTOSOMES
    )

    wgs_output(copied.output_root, "7").withdraw()
    with pytest.raises(NotPublishedError, match="chr7.qced"):
        write_handoff(copied.output_root, AnalysisSettings())
    with pytest.raises(NotPublishedError, match="covariates"):
        write_handoff(str(tmp_path), AnalysisSettings())


def test_rerun_with_fewer_shards_leaves_no_stale_outputs_or_misplaced_tables(
    spark, copied, tmp_path
):
    shards.write_manifest(f"{tmp_path}/one.csv", [shards.Shard("1")])
    StudyRun(spark, replace(copied, shard_manifest=f"{tmp_path}/one.csv")).publish_all()
    metadata_paths = Path(copied.output_root).glob("*/*.json")
    published = {
        path.stem for path in metadata_paths if json.loads(path.read_text())["finished"]
    }
    assert published == {"covariates", "arrays.qced", "chr1.qced"}
    assert {path.parent.name for path in Path(copied.output_root).glob("*/*/")} == {
        "tables"
    }


def test_resume_reuses_outputs_with_catalog_inputs_and_later_as_of_date(spark, copied):
    spark.catalog.createTable("enrolled", copied.inputs["persons"])
    spark.read.parquet(copied.inputs["visit_occurrences"]).createOrReplaceTempView(
        "visits"
    )
    inputs = {
        **copied.inputs,
        "persons": "table:enrolled",
        "visit_occurrences": "table:visits",
    }
    config = replace(copied, inputs=inputs, snapshots={"visit_occurrences": "load 41"})
    next_day = replace(config, rule=replace(config.rule, as_of=date(2024, 1, 2)))
    # Recomputed covariates contain the same cohort, so the genotype sets are still reused.
    for run_config, n_reused in [
        (config, 23),
        (next_day, 24),
        (replace(config, snapshots={}), 23),
    ]:
        run = StudyRun(spark, run_config, resume=True)
        run.publish_all()
        assert len(run.reused) == n_reused


def test_rerun_overwrites_outputs_published_with_other_parameters(
    spark, copied, awkward_folder
):
    modified = replace(
        copied, rule=replace(copied.rule, days=30), limits=QcThresholds(min_maf=0.3)
    )
    StudyRun(spark, modified).publish_all()
    rerun = StudyRun(spark, copied, resume=True)
    rerun.publish_all()
    assert rerun.reused == {f"chr{chromosome}.qced" for chromosome in AUTOSOMES}
    expected = run_sql(awkward_folder, PUBLISH_STUDY_INPUTS)
    assert_same_table(
        build_inventory(spark, copied.output_root).drop("output"), expected
    )


def test_plink_files_stay_consistent_with_republished_sample_sheet(study, tmp_path):
    root = str(tmp_path)
    subset_ids = study.cohort_ids.where("iid > 100")
    for ids, plink_files in [(study.cohort_ids, True), (subset_ids, False)]:
        array = publish_array(study.tables, ids, root, plink_files=plink_files)
        (shard,) = publish_wgs(study.tables, ids, root, ["1"], plink_files)
    variants, _ = bed.read_fileset(study.spark, array.prefix)
    assert variants.count() == array.record()["n_variants"]
    assert pgen.PgenFile(shard.path("pgen")).n_samples == shard.record()["n_samples"]


def test_resume_reuses_only_outputs_with_unchanged_parameters_and_inputs(
    spark, copied, awkward_folder, tmp_path
):
    strict_run = StudyRun(
        spark, replace(copied, limits=QcThresholds(min_maf=0.3)), resume=True
    )
    strict_run.publish_all()
    assert strict_run.reused == {
        "covariates",
        *(f"chr{chromosome}.qced" for chromosome in AUTOSOMES),
    }

    samples_path = str(shutil.copy(f"{awkward_folder}/wgs_samples.parquet", tmp_path))
    moved_config = replace(
        strict_run.config, inputs={**copied.inputs, "wgs_samples": samples_path}
    )
    for _ in range(2):
        run = StudyRun(spark, moved_config, resume=True)
        run.publish_all()
        assert run.reused == {"covariates", "arrays.qced"}
        os.utime(samples_path, (1, 1))


def test_interrupted_run_resumes_without_rewriting_completed_outputs(
    spark, finished, awkward_folder, tmp_path, monkeypatch
):
    config = replace(finished, output_root=str(tmp_path), shards_per_write=22)
    original_finish = Output.finish

    def crash_on_second_shard(output: Output, *args, **kwargs) -> None:
        if output.name == "chr2.qced":
            raise SimulatedCrash
        original_finish(output, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Output, "finish", crash_on_second_shard)
        StudyRun(spark, config).publish_all()
    with pytest.raises(NotPublishedError):
        read_genotype_sets(spark, [wgs_output(config.output_root, "2")])
    completed_paths = [
        *tmp_path.glob("covariates/**/*"),
        *tmp_path.glob("**/*chr1.qced*"),
    ]
    mtimes = [path.stat().st_mtime_ns for path in completed_paths]

    resumed = StudyRun(spark, config, resume=True)
    resumed.publish_all()
    assert resumed.reused == {"covariates", "chr1.qced", "arrays.qced"}
    assert [path.stat().st_mtime_ns for path in completed_paths] == mtimes
    expected = run_sql(awkward_folder, PUBLISH_STUDY_INPUTS)
    assert_same_table(
        build_inventory(spark, config.output_root).drop("output"), expected
    )


def test_write_failure_affects_only_shards_in_that_batch(
    spark, finished, tmp_path, monkeypatch
):
    config = replace(finished, output_root=str(tmp_path), shards_per_write=11)
    original_write_table = genotype_sets.write_table

    def fail_on_last_shard(variants, path: str, **kwargs: str):
        predicate = (
            "chr != '22' OR raise_error('lost for the test') IS NULL"
            if kwargs
            else "true"
        )
        return original_write_table(variants.where(predicate), path, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost for the test"
    ):
        patch.setattr(genotype_sets, "write_table", fail_on_last_shard)
        StudyRun(spark, config).publish_all()
    resumed = StudyRun(spark, config, resume=True)
    resumed.publish_wgs(AUTOSOMES)
    assert resumed.reused == {f"chr{chromosome}.qced" for chromosome in AUTOSOMES[:11]}


@pytest.fixture
def remote_root(spark, tmp_path, monkeypatch) -> str:
    """Simulate remote storage with a URI that Spark and pyarrow both map to a temp directory."""
    host = f"remote{uuid.uuid4().hex}"
    original_locate = files.locate
    mount = str(tmp_path)
    root = f"viewfs://{host}/store"
    spark.conf.set(f"fs.viewfs.mounttable.{host}.link./store", tmp_path.as_uri())

    def locate_remote(path: str):
        if not path.startswith(root):
            return original_locate(path)
        relative_path = path.removeprefix(f"{root}/")
        Path(mount, relative_path).parent.mkdir(parents=True, exist_ok=True)
        return fs.SubTreeFileSystem(mount, fs.LocalFileSystem()), relative_path

    monkeypatch.setattr(files, "locate", locate_remote)
    return root


def test_remote_files_are_concatenated_on_executors(
    spark, finished, awkward_folder, remote_root, tmp_path, monkeypatch
):
    def append_on_executor_only(source: str, stream) -> None:
        if not TaskContext.get():
            raise PermissionError(f"{source} passed through the application")
        original_append_file(source, stream)

    original_append_file = files.append_file
    monkeypatch.setattr(files, "append_file", append_on_executor_only)
    StudyRun(
        spark, replace(finished, output_root=remote_root, plink_files=True)
    ).publish_all()
    expected = run_sql(awkward_folder, PUBLISH_STUDY_INPUTS)
    assert_same_table(build_inventory(spark, remote_root).drop("output"), expected)
    assert (tmp_path / "covariates" / "covariates.tsv").is_file()
    variants, _ = bed.read_fileset(spark, f"{tmp_path}/array_genotypes/arrays.qced")
    assert variants.count() == array_output(remote_root).record()["n_variants"]


def test_failed_write_preserves_existing_file(remote_root, tmp_path):
    files.write_text(f"{remote_root}/iids.txt", "old")
    with pytest.raises(SimulatedCrash), files.publishing(
        f"{remote_root}/iids.txt"
    ) as stream:
        stream.write(b"half")
        raise SimulatedCrash
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "iids.txt": "old"
    }


def test_validates_all_inputs_before_writing(spark, finished, tmp_path):
    inputs = {**finished.inputs, "wgs_samples": finished.inputs["persons"]}
    with pytest.raises(InputError, match="wgs_samples lacks"):
        StudyRun(
            spark, replace(finished, inputs=inputs, output_root=str(tmp_path))
        ).publish_all()
    assert not list(tmp_path.iterdir())


def test_end_to_end_run_reads_and_writes_plink_files(study, awkward_folder, tmp_path):
    spark = study.spark
    tables = study.tables
    chromosomes = ["22", "1", "2"]
    array = GenotypeTables(tables["array_variants"], tables["array_samples"])
    wgs = GenotypeTables(tables["wgs_variants"], tables["wgs_samples"])
    other_tables = [
        name for name in tables.locations if not name.startswith(("array", "wgs"))
    ]
    bed.write_fileset(array, f"{tmp_path}/arrays")
    config = {
        "inputs": {name: tables.path(name) for name in other_tables},
        "array_prefix": f"{tmp_path}/arrays",
        "shard_manifest": shards.write_shards(wgs, chromosomes, str(tmp_path)),
        "output_root": f"{tmp_path}/root",
        "plink_files": True,
        "analysis": {"n_components": 2, "loco_pca": False, "fine_mapping": True},
    }
    (tmp_path / "run.json").write_text(json.dumps(config))
    assert cli.main(["run", f"{tmp_path}/run.json"]) == 0

    def add_calls_column(genotypes: GenotypeTables):
        calls = format_calls("bed_record", genotypes.samples.count())
        return genotypes.variants.withColumn("calls", calls)

    handoff = json.loads((tmp_path / "root" / "handoff.json").read_text())
    prefix = handoff["gwas.genotypes"]["bed"].removesuffix(".bed")
    filtered_df = add_calls_column(bed.read_fileset(spark, prefix))
    expected = run_sql(awkward_folder, ARRAY_QC).drop_columns("variant_no")
    assert_same_table(filtered_df.select(expected.column_names), expected)
    entries = handoff["gwas.imputed_genotypes"]
    output_shards = [
        shards.Shard(e["chr"], e["pgen"], e["pvar"], e["psam"]) for e in entries
    ]
    filtered_df = add_calls_column(shards.ShardSet(spark, output_shards).tables())
    filtered_df = filtered_df.selectExpr("*", "alt_alleles[0] AS alt_allele")
    expected = run_sql(awkward_folder, WGS_QC).drop_columns("variant_no")
    assert_same_table(filtered_df.select(expected.column_names), expected)

    assert cli.main(["analyse", f"{tmp_path}/run.json", f"{tmp_path}/analysis"]) == 0
    for step in ("design", "effects", "combined_effects", "clumps", "credible_sets"):
        assert not spark.read.parquet(f"{tmp_path}/analysis/{step}").isEmpty()


def test_cli_runs_queries_and_reports_errors(spark, awkward_folder, tmp_path, capsys):
    output = f"{tmp_path}/eligible"
    assert (
        cli.main(["query", "eligible_persons", awkward_folder, "--output", output]) == 0
    )
    assert_same_table(
        spark.read.parquet(output), run_sql(awkward_folder, ELIGIBLE_PERSONS)
    )
    assert cli.main(["covariates", str(tmp_path), str(tmp_path)]) == 1
    assert "persons is missing" in capsys.readouterr().err
    assert (
        cli.main(["query", "eligible_persons", awkward_folder, "--output", output]) == 1
    )
    assert "already exists" in capsys.readouterr().err
    assert (
        cli.main(
            ["refresh", awkward_folder, f"{tmp_path}/store", "--since", "2023-01-01"]
        )
        == 1
    )
    assert "needs all records" in capsys.readouterr().err
    assert all(query.__doc__ for query in cli.discover_queries().values())


def test_merge_handles_out_of_order_repeated_and_interrupted_loads(
    study, awkward_folder, tmp_path, monkeypatch
):
    store = CovariateStore(study, str(tmp_path))
    early_df, middle_df, late_df = (
        study.records.where(f"year(loaded_at) {years}")
        for years in ("< 2023", "= 2023", "> 2023")
    )
    store.merge(late_df)
    first_snapshot = store.table.read().toArrow()

    def crash_on_commit(*args, **kwargs) -> None:
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.table, "commit", crash_on_commit)
        store.merge(early_df)
    assert_same_table(store.table.read(), first_snapshot)

    for _ in range(2):
        store.merge(middle_df)
        assert_same_table(store.table.read(), run_sql(awkward_folder, COVARIATE_TABLE))
    assert store.table.latest_keys().isEmpty()
    assert_same_table(store.table.read(version=1), first_snapshot)
