"""Read back a run's published outputs to audit their contents."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.batches import Batches, Columns, map_partitions, slice_batches
from cohortloom.functions.call_columns import call_totals
from cohortloom.functions.calls import decode_call_matrix, text_column
from cohortloom.functions.expressions import named, union_by_name, sql_string_list
from cohortloom.functions.tracks import TRACKS, track_columns, variants_per_batch
from cohortloom.plans.covariates import covariates_output, read_covariates
from cohortloom.plans.genotype_sets import (
    ARRAY_FOLDER,
    ARRAY_NAME,
    WGS_FOLDER,
    WGS_SET_NAME,
    array_output,
    read_genotype_sets,
    wgs_output,
)
from cohortloom.plans.study_run import StudyRun
from cohortloom.session import run_concurrently
from cohortloom.settings import AUTOSOMES, PHENOTYPES
from cohortloom.sources import bed
from cohortloom.sources.publication import Output
from cohortloom.sources.records_by_line import GenotypeTables
from cohortloom.sources.schemas import ddl
from cohortloom.sources.shards import ENDINGS, LINE_NO, Shard, ShardSet

_METRIC_COLUMNS = ("n_rows", "n_samples", "n_missing", "value_sum")


def build_inventory(
    spark: SparkSession,
    root: str,
    chromosomes: Sequence[str] = AUTOSOMES,
    phenotypes: Sequence[str] = PHENOTYPES,
    array_name: str = ARRAY_NAME,
) -> DataFrame:
    """Return row, sample and missing-value counts and the sum of values per published ``output``.

    Values are the phenotype cells of the covariate table, and the calls of a genotype set.
    """
    covariates = covariates_output(root)
    array = array_output(root, array_name)
    shards = {name: wgs_output(root, name) for name in chromosomes}
    entries = [
        (covariates.name, "covariates", "all"),
        (array.name, ARRAY_FOLDER, "all"),
    ]
    entries += [(output.name, WGS_FOLDER, name) for name, output in shards.items()]
    sheet_paths = [
        array.path("fam"),
        *(output.path("psam") for output in shards.values()),
    ]
    metrics = union_by_name(
        _compute_covariate_metrics(
            read_covariates(spark, root), covariates.name, phenotypes
        ),
        _compute_call_metrics(spark, [array], f"'{array.name}'"),
        _compute_call_metrics(spark, list(shards.values()), WGS_SET_NAME),
        _compute_sample_sheet_metrics(spark, sheet_paths),
    )
    totals = metrics.groupBy("output").agg(
        *named(**{name: f"sum({name})" for name in _METRIC_COLUMNS})
    )
    values_sql = ", ".join(f"({sql_string_list(entry)})" for entry in entries)
    return (
        spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS outputs(output, dataset, shard)"
        )
        .join(totals, "output", "left")
        .selectExpr(
            "output",
            "dataset",
            "shard",
            *(f"coalesce({m}, 0) AS {m}" for m in _METRIC_COLUMNS),
        )
    )


def read_published_variants(run: StudyRun) -> DataFrame:
    """Read all variants from a run's .bed and .pgen files, with calls decoded to text."""
    array = array_output(run.root, run.config.array_name)
    outputs = {name: wgs_output(run.root, name) for name in run.chromosomes}
    shards = [
        Shard(name, *map(output.path, ENDINGS)) for name, output in outputs.items()
    ]
    array_variants, wgs_variants = run_concurrently(
        run.spark,
        lambda: decode_variants_to_text(
            bed.read_fileset(run.spark, array.path("bed").removesuffix(".bed"))
        ),
        lambda: decode_variants_to_text(ShardSet(run.spark, shards).tables()),
    )
    all_variants = union_by_name(
        array_variants.withColumn("path", F.lit(array.file(array.name))),
        wgs_variants.selectExpr(
            "*", f"concat('{WGS_FOLDER}/', {WGS_SET_NAME}) AS path"
        ),
    )
    variant_columns = "chr", "pos", "coalesce(variant_id, '.') AS variant_id"
    return all_variants.selectExpr(
        "path", LINE_NO, *variant_columns, "calls", "phases", "dosages"
    )


def decode_variants_to_text(tables: GenotypeTables) -> DataFrame:
    """Decode packed variants, adding ``calls`` and any ``phases`` and ``dosages`` as text columns.

    Text is many times the size of the packed records, so each batch is yielded once it is decoded.
    """
    variants = tables.variants
    n_samples = tables.samples.count()
    tracks = {name: TRACKS[name] for name in track_columns(variants.columns)}
    batch_size = variants_per_batch(tracks, n_samples)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, batch_size):
            decoded = {
                "calls": text_column(decode_call_matrix(batch["bed_record"], n_samples))
            }
            for name, track in tracks.items():
                decoded[f"{name}s"] = track.text(track.matrix(batch[name], n_samples))
            yield dict(zip(batch.column_names, batch.columns, strict=True)) | decoded

    text_fields = dict.fromkeys(["calls", *(f"{name}s" for name in tracks)], "string")
    return map_partitions(
        variants, decode_batches, ddl(dict(variants.dtypes) | text_fields)
    )


def _compute_covariate_metrics(
    covariates: DataFrame, output_name: str, phenotypes: Sequence[str]
) -> DataFrame:
    phenotype_columns = [name for name in phenotypes if name in covariates.columns]
    return covariates.groupBy("IID").agg(
        *named(
            output=f"'{output_name}'",
            n_rows="count(*)",
            n_samples="1",
            n_missing=" + ".join(
                ["0", *(f"count_if({name} IS NULL)" for name in phenotype_columns)]
            ),
            value_sum=" + ".join(
                ["0", *(f"count_if({name} = 1)" for name in phenotype_columns)]
            ),
        )
    )


def _compute_call_metrics(
    spark: SparkSession, outputs: Sequence[Output], name_expr: str
) -> DataFrame:
    variants, n_samples = read_genotype_sets(spark, outputs)
    return variants.withColumn(
        "totals", call_totals("bed_record", n_samples)
    ).selectExpr(
        f"{name_expr} AS output",
        "1 AS n_rows",
        "totals.n_missing",
        "totals.copies AS value_sum",
    )


def _compute_sample_sheet_metrics(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Return one row per output and person id, which is the second field in both .fam and .psam."""
    return (
        spark.read.text(list(paths))
        .where("NOT startswith(value, '#')")
        .selectExpr(
            "regexp_replace(_metadata.file_name, '[.][a-z]+$', '') AS output",
            r"split_part(value, '\t', 2) AS sheet_id",
        )
        .distinct()
        .selectExpr("output", "1 AS n_samples")
    )
