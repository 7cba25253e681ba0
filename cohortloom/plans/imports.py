"""Ingest source files into validated input tables. Each job writes to its own folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.cohort import ancestry_lines, repeated_ids
from cohortloom.operators.record_reports import (
    ACCEPTED,
    build_birth_date_lookup,
    count_by_validation_status,
    with_validation_status,
)
from cohortloom.operators.records import union_record_tables
from cohortloom.session import run_concurrently, small_variant_batches, workspace
from cohortloom.settings import sort_chromosomes
from cohortloom.sources import bed
from cohortloom.sources.ancestry import read_ancestry_file
from cohortloom.sources.deliveries import read_deliveries
from cohortloom.sources.parquet import write_table
from cohortloom.sources.records_by_line import GenotypeTables
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.shards import ShardSet, read_manifest, write_shards
from cohortloom.sources.tables import Tables
from cohortloom.study import Study


def import_ancestry(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Store the ancestry file as a table, and its lines without an integer id in ``quarantine``.

    Returns (person_id, superpopulation, id_lines), where ``id_lines`` > 1 marks a duplicate id.
    """
    predictions, rejected = read_ancestry_file(spark, path)
    stored, _ = run_concurrently(
        spark,
        lambda: write_table(predictions, f"{folder}/ancestry_predictions.parquet"),
        lambda: rejected.write.parquet(f"{folder}/quarantine/ancestry_lines.parquet"),
    )
    lines = ancestry_lines(stored)
    duplicate_ids = broadcast_if_small(repeated_ids(lines))
    return lines.join(duplicate_ids, "person_id", "left").fillna({"id_lines": 1})


def import_array(spark: SparkSession, prefix: str, folder: str) -> GenotypeTables:
    """Store a .bed, .bim and .fam file set as ``array_variants`` and ``array_samples``."""
    return _store_genotype_tables(bed.read_fileset(spark, prefix), f"{folder}/array")


def import_shards(
    spark: SparkSession, manifest: str, folder: str, accept_loss: bool = False
) -> GenotypeTables:
    """Store a manifest's shards as ``wgs_variants`` (partitioned by chr) and ``wgs_samples``."""
    shard_set = ShardSet(spark, read_manifest(manifest), accept_loss)
    return _store_genotype_tables(shard_set.tables(), f"{folder}/wgs", shard="chr")


def merge_deliveries(tables: Tables, folder: str, accept_loss: bool = False) -> str:
    """Merge the ``wgs_deliveries`` files into one shard per chromosome and return their manifest.

    Delivery order, phase and dosage are preserved.
    """
    samples = tables["wgs_samples"]
    with small_variant_batches(tables.spark), workspace(
        tables.spark, "deliveries"
    ) as materialize:
        variants = materialize(
            read_deliveries(tables["wgs_deliveries"], samples.count(), accept_loss)
        )
        chromosomes = sort_chromosomes(
            row.chr for row in variants.select("chr").distinct().collect()
        )
        return write_shards(GenotypeTables(variants, samples), chromosomes, folder)


def _store_genotype_tables(
    tables: GenotypeTables, prefix: str, **partition_exprs: str
) -> GenotypeTables:
    stored = run_concurrently(
        tables.variants.sparkSession,
        lambda: write_table(
            tables.variants, f"{prefix}_variants.parquet", **partition_exprs
        ),
        lambda: write_table(tables.samples, f"{prefix}_samples.parquet"),
    )
    return GenotypeTables(*stored)


def validate_records(study: Study, folder: str) -> DataFrame:
    """Sort each record table into ``<table>/accepted=true`` and the quarantine ``accepted=false``.

    Records keep their columns and gain their verdict, so an accepted folder can serve as a run's
    input. Returns the counts per source and verdict, with the severe events among them, which
    tells what dropping those records would cost the study.
    """
    tables = {domain: study.tables[domain.table] for domain in DOMAINS.values()}
    birth_dates = build_birth_date_lookup(study.tables["persons"])
    validated = {
        domain.table: with_validation_status(df, domain, birth_dates)
        for domain, df in tables.items()
    }
    write_tasks = (
        partial(write_table, df, f"{folder}/{name}", accepted=f"verdict = '{ACCEPTED}'")
        for name, df in validated.items()
    )
    lookup, *written = run_concurrently(study.spark, lambda: study.lookup, *write_tasks)
    stored = dict(zip(validated, written, strict=True))
    return count_by_validation_status(
        union_record_tables(stored.get, further=["verdict"]), lookup
    )
