"""Incrementally filter WGS variants as their files arrive."""

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Columns
from cohortloom.functions.calls import BED, matrix_to_binary, count_calls
from cohortloom.functions.expressions import named
from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.samples import SampleAxis
from cohortloom.operators.wgs_qc import SHEET_COLUMNS, SNV_COLUMNS, filter_wgs
from cohortloom.session import GENOTYPE_SCAN_SETTINGS
from cohortloom.sources import files, pgen
from cohortloom.sources.versioned import VersionedTable
from cohortloom.streaming.runner import append_stream_to_table, update_table_from_stream
from cohortloom.study import Study

_COUNT_COLUMNS = ("n_read", "n_published", "n_missing", "alt_copies")


def follow_wgs(study: Study, folder: str, batch_files: int | None = None) -> DataFrame:
    """Append the filtered variants to ``variants/chr=<chr>`` and return counts per chromosome.

    Output counts are computed from the published files, so the two are always consistent.
    """
    source = study.tables.stream("wgs_variants", batch_files)
    snvs = filter_wgs(
        Genotypes(source, _get_or_create_sample_axis(study, f"{folder}/samples"))
    )
    schema = "bed_record binary, n_missing bigint, alt_copies bigint"
    filtered = snvs.per_variant(_pack_and_count, schema, SNV_COLUMNS)
    append_stream_to_table(
        filtered, f"{folder}/variants", "chr", settings=GENOTYPE_SCAN_SETTINGS
    )

    published = study.spark.readStream.schema(filtered.schema).parquet(
        f"{folder}/variants"
    )
    totals = (
        source.selectExpr("chr", "1", "0", "0", "0")
        .union(published.selectExpr("chr", "0", "1", "n_missing", "alt_copies"))
        .toDF("chr", *_COUNT_COLUMNS)
        .groupBy("chr")
        .agg(*named(**{name: f"sum({name})" for name in _COUNT_COLUMNS}))
    )
    counts_table = VersionedTable(study.spark, f"{folder}/tally")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Commit replayed batches too: Spark's state store only advances if the batch is consumed.
        counts_table.commit(batch_df, replace_all=True)

    return update_table_from_stream(
        counts_table, totals, process_batch, output_mode="complete"
    )


def _get_or_create_sample_axis(study: Study, prefix: str) -> SampleAxis:
    """Return the cohort's sample axis, saved on the first run and reused to keep records aligned."""
    sample_sheet = study.tables["wgs_samples"]
    if files.exists(f"{prefix}.psam"):
        schema = "fid bigint, iid bigint, sex string"
        saved_samples = study.spark.read.csv(
            f"{prefix}.psam", schema, sep="\t", comment="#"
        )
        return SampleAxis(sample_sheet, saved_samples.select("iid"))
    axis = SampleAxis(sample_sheet, study.cohort_ids)
    pgen.write_samples(axis.kept_sheet(), SHEET_COLUMNS, [prefix])
    return axis


def _pack_and_count(calls: np.ndarray) -> Columns:
    counts = count_calls(calls)
    return {
        "bed_record": matrix_to_binary(BED.pack(calls)),
        "n_missing": counts.n_missing,
        "alt_copies": counts.copies,
    }
