"""Queries that publish QC-filtered genotype sets, convert file formats and run the full workflow."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.call_columns import format_calls
from cohortloom.operators.wgs_qc import SNV_COLUMNS
from cohortloom.plans.genotype_sets import (
    ARRAY_COLUMNS,
    publish_array,
    publish_wgs,
    read_genotype_sets,
)
from cohortloom.plans.handoff import read_handoff
from cohortloom.plans.imports import merge_deliveries
from cohortloom.plans.inventory import decode_variants_to_text, build_inventory
from cohortloom.plans.study_run import RunConfig, StudyRun
from cohortloom.queries import build_standard_study
from cohortloom.session import new_scratch_folder
from cohortloom.settings import AUTOSOMES
from cohortloom.sources import bed, pgen, shards
from cohortloom.sources.records_by_line import GenotypeTables
from cohortloom.study import Study

_SHARD_COLUMNS = (
    "chr",
    "pos",
    "variant_id",
    "ref_allele",
    f"{pgen.ALT_FIELD} AS alt",
    "calls",
)


def array_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish array genotypes for the cohort's samples, dropping variants that fail QC."""
    study = build_standard_study(spark, folder)
    output = publish_array(
        study.tables, study.on_array.cohort_ids, new_scratch_folder(spark, "array")
    )
    variants, n_samples = read_genotype_sets(spark, [output])
    calls = format_calls("bed_record", n_samples)
    return variants.withColumn("calls", calls).drop("cm", "bed_record")


def wgs_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish biallelic SNVs from the WGS data for the cohort's samples."""
    study = build_standard_study(spark, folder)
    outputs = publish_wgs(
        study.tables, study.sequenced.cohort_ids, new_scratch_folder(spark, "wgs")
    )
    variants, n_samples = read_genotype_sets(spark, outputs)
    return variants.select(
        *SNV_COLUMNS, format_calls("bed_record", n_samples).alias("calls")
    )


def array_fileset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the filtered array as .bed/.bim/.fam; return each variant's line number and record."""
    genotypes = build_standard_study(spark, folder).filtered_array
    filtered_tables = GenotypeTables(
        genotypes.packed(ARRAY_COLUMNS), genotypes.axis.kept_sheet()
    )
    exported_df = bed.write_fileset(
        filtered_tables, f"{new_scratch_folder(spark, 'array-files')}/arrays.qced"
    )
    return exported_df.selectExpr("variant_no", "line_no", "hex(bed_record) AS bed_hex")


def pgen_shard_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Write autosomal WGS data as compressed .pgen shards and read them back."""
    tables = build_standard_study(spark, folder).tables
    wgs_tables = GenotypeTables(tables["wgs_variants"], tables["wgs_samples"])
    manifest = shards.write_shards(
        wgs_tables, AUTOSOMES, new_scratch_folder(spark, "shards")
    )
    return _read_shards_as_text(spark, manifest).selectExpr(*_SHARD_COLUMNS)


def delivered_shard_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge delivered .pgen files into one shard per chromosome, preserving phase and dosage."""
    tables = build_standard_study(spark, folder).tables
    output_folder = new_scratch_folder(spark, "merged-shards")
    variants = _read_shards_as_text(spark, merge_deliveries(tables, output_folder))
    return variants.selectExpr(shards.LINE_NO, *_SHARD_COLUMNS, "phases", "dosages")


def publish_study_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full workflow and return summary counts for its three output folders."""
    config = build_standard_run_config(
        build_standard_study(spark, folder), new_scratch_folder(spark, "study")
    )
    StudyRun(spark, config).publish_all()
    return build_inventory(spark, config.output_root).drop("output")


def handoff_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a run as input files for association tools, with a JSON manifest listing them."""
    config = build_standard_run_config(
        build_standard_study(spark, folder), new_scratch_folder(spark, "handoff")
    )
    run = StudyRun(spark, replace(config, plink_files=True))
    run.publish_all()
    return read_handoff(spark, run.write_handoff())


def build_standard_run_config(study: Study, workspace: str) -> RunConfig:
    """Write a manifest of all autosomes and configure table output to ``<workspace>/outputs``."""
    manifest = f"{workspace}/shards.csv"
    shards.write_manifest(manifest, [shards.Shard(name) for name in AUTOSOMES])
    return RunConfig(
        study.tables.locations,
        output_root=f"{workspace}/outputs",
        shard_manifest=manifest,
        plink_files=False,
        rule=study.rule,
        limits=study.limits,
    )


def _read_shards_as_text(spark: SparkSession, manifest: str) -> DataFrame:
    return decode_variants_to_text(
        shards.ShardSet(spark, shards.read_manifest(manifest)).tables()
    )
