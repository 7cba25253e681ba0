"""Filter the array and WGS genotype sets to a sample list and publish them.

A published set is a Parquet table of variants with packed calls, and a sample sheet in call order.
With ``plink_files`` it is also written as .bed and .bim, or as .pgen and .pvar. PLINK files from an
earlier run are always overwritten, or tools would pair their stale calls with the new sheet.

The sample list is a file with one id per line, or a DataFrame of distinct ``iid`` values.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from cohortloom.errors import NotPublishedError
from cohortloom.functions.expressions import IS_AUTOSOME, named
from cohortloom.functions.tracks import track_columns
from cohortloom.operators.array_qc import filter_array, filter_non_autosomal
from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.samples import SampleAxis
from cohortloom.operators.wgs_qc import SHEET_COLUMNS, SNV_COLUMNS, filter_wgs
from cohortloom.session import run_concurrently
from cohortloom.settings import AUTOSOMES, QcThresholds
from cohortloom.sources import bed, files, pgen, shards
from cohortloom.sources.parquet import write_table
from cohortloom.sources.publication import Output, new_table_path
from cohortloom.sources.tables import Tables
from cohortloom.sources.text import read_sample_ids

log = logging.getLogger(__name__)

ARRAY_FOLDER = "array_genotypes"
ARRAY_NAME = "arrays"
WGS_FOLDER = "imputed_genotypes"
ARRAY_COLUMNS = ("variant_no", "chr", "variant_id", "cm", "pos", "allele1", "allele2")
WGS_SET_NAME = "concat('chr', chr, '.qced')"


def array_output(root: str, name: str = ARRAY_NAME) -> Output:
    return Output(f"{root}/{ARRAY_FOLDER}/{name}.qced")


def wgs_output(root: str, chromosome: str) -> Output:
    return Output(f"{root}/{WGS_FOLDER}/chr{chromosome}.qced")


def publish_array(
    tables: Tables,
    sample_list: str | DataFrame,
    root: str,
    limits: QcThresholds = QcThresholds(),
    plink_files: bool = False,
    fingerprint: str | None = None,
    name: str = ARRAY_NAME,
    all_chromosomes: bool = False,
) -> Output:
    """Publish the array variants that meet ``limits`` among the listed samples as ``<name>.qced``.

    Non-autosomal variants are excluded and counted in the output metadata. With
    ``all_chromosomes`` they go through ploidy-aware QC instead, and are published if they pass.
    """
    spark = tables.spark
    output = array_output(root, name)
    sheet = tables["array_samples"]
    ids = _ids(spark, sample_list)
    axis = SampleAxis(
        sheet, ids.join(sheet["iid", "sex"], "iid") if all_chromosomes else ids
    )
    genotypes = Genotypes(tables["array_variants"], axis)
    passing = filter_array(genotypes, limits).packed(ARRAY_COLUMNS)
    if all_chromosomes:
        passing = passing.union(
            filter_non_autosomal(genotypes, limits).packed(ARRAY_COLUMNS)
        )
    excluded = genotypes.variants.where(
        "false" if all_chromosomes else f"NOT {IS_AUTOSOME}"
    )
    contents = {"table": new_table_path(), **output.files_by_ending("fam")}
    table_path = f"{output.root}/{contents['table']}"
    observation = Observation()

    output.withdraw()
    stored, _, n_excluded = run_concurrently(
        spark,
        lambda: write_table(
            passing.observe(observation, *named(n="count(*)")), table_path
        ),
        lambda: bed.write_samples(axis.kept_sheet(), output.prefix),
        excluded.count,
    )
    if plink_files or files.exists(f"{output.prefix}.bed"):
        bed.write_variants(stored, output.prefix)
        contents |= output.files_by_ending(*bed.EXTENSIONS)
    metrics = {
        "n_variants": observation.get["n"],
        "n_samples": len(axis),
        "n_set_aside": n_excluded,
    }
    log.info(
        "array: %(n_variants)d variants pass, %(n_set_aside)d are set aside", metrics
    )
    output.finish(contents, fingerprint, schema=passing.schema.toDDL(), **metrics)
    return output


def publish_wgs(
    tables: Tables,
    sample_list: str | DataFrame,
    root: str,
    chromosomes: Sequence[str] = AUTOSOMES,
    plink_files: bool = False,
    fingerprints: Mapping[str, str | None] | None = None,
) -> list[Output]:
    """Publish the biallelic SNVs for the listed samples as ``chr<chr>.qced`` sets.

    All ``chromosomes`` are filtered in one scan without a shuffle, so a large chromosome is spread
    over as many tasks as it has input splits. Any phase and dosage data is preserved.
    """
    spark = tables.spark
    outputs = {name: wgs_output(root, name) for name in chromosomes}
    prefixes = {name: output.prefix for name, output in outputs.items()}
    axis = SampleAxis(tables["wgs_samples"], _ids(spark, sample_list))
    output_columns = [*SNV_COLUMNS, *track_columns(tables["wgs_variants"].columns)]
    snvs = filter_wgs(Genotypes(tables["wgs_variants"], axis), chromosomes).packed(
        output_columns
    )
    table_path = new_table_path()
    observation = Observation()
    observed_snvs = snvs.observe(
        observation,
        *named(**{f"chr{name}": f"count_if(chr = '{name}')" for name in chromosomes}),
    )

    for output in outputs.values():
        output.withdraw()
    stored, _, digest = run_concurrently(
        spark,
        lambda: write_table(observed_snvs, f"{root}/{table_path}", set=WGS_SET_NAME),
        lambda: pgen.write_samples(
            axis.kept_sheet(), SHEET_COLUMNS, list(prefixes.values())
        ),
        axis.selected.selectExpr("bit_xor(xxhash64(iid, sample_idx))").first,
    )
    extensions = ("psam",)
    if plink_files or any(
        files.exists(f"{prefix}.pgen") for prefix in prefixes.values()
    ):
        pgen_variants = stored.selectExpr("*", "array(alt_allele) AS alt_alleles")
        pgen.write_variants(pgen_variants, len(axis), prefixes)
        extensions = shards.ENDINGS

    variant_counts = observation.get
    metadata = {
        "schema": snvs.schema.toDDL(),
        "n_samples": len(axis),
        "samples": digest[0],
    }
    for name, output in outputs.items():
        contents = output.files_by_ending(*extensions)
        if variant_counts[f"chr{name}"]:
            contents["table"] = f"{table_path}/set={output.name}"
        fingerprint = fingerprints and fingerprints[name]
        output.finish(
            contents, fingerprint, n_variants=variant_counts[f"chr{name}"], **metadata
        )
    log.info(
        "sequencing: %d variants pass in %d sets",
        sum(variant_counts.values()),
        len(outputs),
    )
    return list(outputs.values())


def read_genotype_sets(
    spark: SparkSession, outputs: Sequence[Output]
) -> tuple[DataFrame, int]:
    """Return the variants and sample count of published sets, which must have the same samples."""
    records = [output.record() for output in outputs]
    if len({(record["n_samples"], record.get("samples")) for record in records}) > 1:
        raise NotPublishedError(
            f"the sets in {outputs[0].folder} have different samples"
        )
    paths = [path for output in outputs if (path := output.path("table"))]
    return (
        spark.read.schema(records[0]["schema"]).parquet(*paths),
        records[0]["n_samples"],
    )


def _ids(spark: SparkSession, sample_list: str | DataFrame) -> DataFrame:
    return (
        read_sample_ids(spark, sample_list)
        if isinstance(sample_list, str)
        else sample_list
    )
