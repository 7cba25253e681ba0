"""Delimited text helpers for TSV output, sample ID lists and order-sensitive files."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.operators.numbering import add_row_number_by_bucket
from cohortloom.session import checkpoint
from cohortloom.sources import files

TSV_OPTIONS = {
    "sep": "\t",
    "nullValue": "NA",
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def format_tsv_line(df: DataFrame) -> Column:
    """Format each row of ``df`` as a TSV line, quoting where needed and writing nulls as NA."""
    fields = (
        (
            rf"""IF({name} RLIKE '[\t\r\n"]', concat('"', replace({name}, '"', '""'), '"'), {name})"""
            if dtype == "string"
            else f"string({name})"
        )
        for name, dtype in df.dtypes
    )
    fields_sql = ", ".join(f"coalesce({field}, 'NA')" for field in fields)
    return F.expr(rf"concat(concat_ws('\t', {fields_sql}), '\n')")


def format_unquoted_line(*fields: str) -> Column:
    """Format SQL expressions as an unquoted TSV line, failing on embedded tabs or line breaks."""
    fields_sql = ", ".join(f"CAST({field} AS string)" for field in fields)
    return F.expr(rf"""IF(concat({fields_sql}) RLIKE '[\t\r\n]',
                raise_error(concat_ws(' ', 'a field holds a tab or a line break:', {fields_sql})),
                concat(concat_ws('\t', {fields_sql}), '\n'))""")


def read_sample_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct ``iid`` values from a sample list with one ID per line."""
    if not files.exists(path):
        raise InputError(f"the sample list {path} does not exist")
    return spark.read.csv(path, schema="iid bigint", mode="FAILFAST").distinct()


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read non-empty lines from text files as ``file_no`` (index into ``paths``) and ``value``.

    ``split_start`` and ``read_order`` give the line order within each file. They depend on the
    input splits, so the result is checkpointed to ensure the files are read only once.
    """
    file_no_by_path = F.create_map(
        *(
            F.lit(item)
            for i, path in enumerate(paths)
            for item in (_strip_scheme(path), i)
        )
    )
    path_sql = r"url_decode(replace(regexp_replace(_metadata.file_path, '^[^:]*:/*', ''), '+', '%2B'))"
    return checkpoint(
        spark.read.text(list(paths))
        .where("value != ''")
        .select(
            file_no_by_path[F.expr(path_sql)].alias("file_no"),
            F.expr("_metadata.file_block_start AS split_start"),
            F.expr("monotonically_increasing_id() AS read_order"),
            "value",
        )
    )


def _strip_scheme(path: str) -> str:
    return posixpath.normpath(files.qualified(path).split(":", 1)[1].lstrip("/"))


def split_and_number_lines(lines: DataFrame) -> DataFrame:
    """Parse ``read_lines`` output into ``file_no``, zero-based ``line_no`` and a ``fields`` array.

    Row numbering runs per input split. Lines without tabs are treated as space-delimited.
    """
    numbered = add_row_number_by_bucket(
        lines, "line_no", "split_start", ["read_order"], ["file_no"]
    )
    return numbered.selectExpr(
        "file_no",
        "line_no",
        r"IF(contains(value, '\t'), split(value, '\t'), split(trim(value), ' +')) AS fields",
    )
