"""PLINK array filesets: genotype calls in ``.bed``, variants in ``.bim``, samples in ``.fam``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.functions.batches import Columns
from cohortloom.functions.calls import matrix_to_binary, record_size
from cohortloom.operators.numbering import sort_and_add_row_number
from cohortloom.session import run_concurrently
from cohortloom.sources import files
from cohortloom.sources.assembly import write_files
from cohortloom.sources.records_by_line import GenotypeTables, attach_records
from cohortloom.sources.text import (
    split_and_number_lines,
    format_unquoted_line,
    read_lines,
)

EXTENSIONS = ("bed", "bim", "fam")
# Magic bytes of a variant-major .bed file.
MAGIC = bytes([0x6C, 0x1B, 0x01])

_N_FIELDS = 6


def read_fileset(spark: SparkSession, prefix: str) -> GenotypeTables:
    """Read a fileset into ``array_variants`` and ``array_samples`` tables.

    The files are validated against each other first. Each task then reads its own .bed byte ranges.
    """
    bed, bim, fam = (
        f"{files.qualified(prefix)}.{extension}" for extension in EXTENSIONS
    )
    if missing := [path for path in (bed, bim, fam) if not files.exists(path)]:
        raise InputError(f"the array file set lacks {', '.join(missing)}")
    variant_lines, sample_lines = run_concurrently(
        spark, lambda: read_lines(spark, [bim]), lambda: read_lines(spark, [fam])
    )
    n_variants, n_samples = run_concurrently(
        spark, variant_lines.count, sample_lines.count
    )
    record_bytes = record_size(n_samples)
    with files.open_input(bed) as bed_file:
        if bed_file.read(len(MAGIC)) != MAGIC:
            raise InputError(f"{bed} does not start like a variant-major .bed file")
        if bed_file.size() != (expected_size := len(MAGIC) + n_variants * record_bytes):
            raise InputError(
                f"{bed} has {bed_file.size()} bytes, but {n_variants} variants "
                f"of {n_samples} samples need {expected_size}"
            )

    def read_records(file_no: int, line_numbers: np.ndarray) -> Columns:
        first = line_numbers[0]
        count = line_numbers[-1] - line_numbers[0] + 1
        with files.open_input(bed) as source:
            content = source.read_at(
                count * record_bytes, len(MAGIC) + first * record_bytes
            )
        records = np.frombuffer(content, np.uint8).reshape(count, record_bytes)
        return {"bed_record": matrix_to_binary(records[line_numbers - first])}

    metadata_df = _validate_fields(
        split_and_number_lines(variant_lines), "bim"
    ).selectExpr(
        "file_no",
        "line_no",
        "line_no + 1 AS variant_no",
        "fields[0] AS chr",
        "nullif(fields[1], '.') AS variant_id",
        "double(fields[2]) AS cm",
        "bigint(fields[3]) AS pos",
        "fields[4] AS allele1",
        "fields[5] AS allele2",
    )
    samples = _validate_fields(split_and_number_lines(sample_lines), "fam").selectExpr(
        "bigint(fields[1]) AS iid",
        "line_no AS sample_idx",
        "fields[0] AS fid",
        "fields[2] AS father",
        "fields[3] AS mother",
        "coalesce(try_cast(fields[4] AS int), 0) AS sex",
        "fields[5] AS pheno",
    )
    columns = {"bed_record": "binary"}
    variants = attach_records(metadata_df, read_records, columns, n_variants, n_samples)
    return GenotypeTables(variants, samples)


def _validate_fields(lines: DataFrame, extension: str) -> DataFrame:
    error_expr = f"concat('.{extension} line ', line_no + 1, ' does not have {_N_FIELDS} fields')"
    fields_expr = f"IF(size(fields) = {_N_FIELDS}, fields, raise_error({error_expr}))"
    return lines.withColumn("fields", F.expr(fields_expr))


def write_fileset(tables: GenotypeTables, prefix: str) -> DataFrame:
    """Write the .bed, .bim and .fam files and return the result of ``write_variants``."""
    written_df, _ = run_concurrently(
        tables.variants.sparkSession,
        lambda: write_variants(tables.variants, prefix),
        lambda: write_samples(tables.samples, prefix),
    )
    return written_df


def write_variants(variants: DataFrame, prefix: str) -> DataFrame:
    """Write packed ``variants`` to .bed and .bim files, sorted by ``variant_no``.

    Return the variants with ``line_no``, their 1-based position in both files.
    """
    sorted_df = sort_and_add_row_number(variants, "place", ["variant_no"])
    line = format_unquoted_line(
        "chr", "coalesce(variant_id, '.')", "cm", "pos", "allele1", "allele2"
    )
    chunks_df = sorted_df.select("bed_record", line.alias("line")).selectExpr(
        "stack(2, 0, bed_record, 1, binary(line)) AS (file_no, data)"
    )
    write_files({f"{prefix}.bed": MAGIC, f"{prefix}.bim": b""}, chunks_df)
    return sorted_df.selectExpr("* EXCEPT (place)", "place + 1 AS line_no")


def write_samples(samples: DataFrame, prefix: str) -> None:
    """Write ``samples`` to a .fam file, sorted by ``sample_idx`` to match the calls."""
    line = format_unquoted_line("fid", "iid", "father", "mother", "sex", "pheno")
    lines = samples.orderBy("sample_idx").select(
        F.lit(0).alias("file_no"), line.alias("data")
    )
    write_files({f"{prefix}.fam": b""}, lines)
