"""Splittable reader for TSV files with a header, using the same grammar at any file size.

A record ends at an unquoted LF or CRLF. A field that starts with a quote extends to the closing
quote and may contain tabs, line breaks and escaped (doubled) quotes. Quotes anywhere else are
literal characters.

Spark's CSV reader only supports quoted line breaks in multiline mode, which reads each file in a
single task and requires uniform line endings. This reader instead reads lines in parallel splits
and then merges them into records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.functions.expressions import named
from cohortloom.session import checkpoint
from cohortloom.sources import files

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_OPEN_QUOTE_PATTERN}"[^\t]*+|(?!")[^\t]*+'
_UNCLOSED_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN})\t)*+{_OPEN_QUOTE_PATTERN}\z"
_LINE_POSITION = "struct(split_start, read_order)"


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV file, or a folder of files with the same header, as string columns.

    Empty, NA and missing fields become null, and blank lines are skipped. An unclosed quote raises
    ``InputError``, since all following lines would otherwise be parsed as part of that field.
    """
    if not files.list_data_files(path):
        raise InputError(f"{path} does not exist")
    lines = checkpoint(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
            "value",
        )
    )
    records = _merge_multiline_records(lines).withColumn(
        "value", F.regexp_replace("value", r"\r\z", "")
    )
    records = records.where("value != ''").withColumn("fields", _fields(F.col("value")))
    header_aggs = named(place="min(place)", names="min_by(fields, place)")
    headers = records.groupBy("file").agg(*header_aggs).collect()
    if len({tuple(header.names) for header in headers}) != 1:
        raise InputError(f"{path} has no header, or files with different headers")

    is_header = F.col("place.read_order").isin(
        [header.place.read_order for header in headers]
    )
    field_exprs = (
        f"nullif(nullif(get(fields, {i}), ''), 'NA')"
        for i in range(len(headers[0].names))
    )
    return records.where(~is_header).selectExpr(*field_exprs).toDF(*headers[0].names)


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
        unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(record, F.lit("\t"))
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(rf"({_FIELD_PATTERN})\t")), unquote
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field and return (file, place, value) records.

    Whether a line ends inside quotes depends on whether it starts inside them. Each line preserves
    that state, toggles it, or resets it to a fixed value. The state before a line is therefore
    determined by the last reset and the toggles since, both computed as running aggregates.
    """
    opens_quote = F.col("value").rlike(_UNCLOSED_LINE_PATTERN)
    if lines.where(opens_quote).isEmpty():
        return lines.selectExpr("file", f"{_LINE_POSITION} AS place", "value")
    stays_quoted = F.concat(F.lit('"'), "value").rlike(_UNCLOSED_LINE_PATTERN)
    lines = lines.withColumns({"opens": opens_quote, "stays": stays_quoted})
    lines = _add_running_aggregate(
        lines, "flips", "sum", "int(opens AND NOT stays)", "zeroifnull({}) + {}"
    )
    reset_sql = f"IF(opens = stays, struct({_LINE_POSITION}, int(opens) + flips AS parity), NULL)"
    lines = _add_running_aggregate(
        lines, "settled", "max", reset_sql, "greatest({}, {})"
    )
    lines = lines.selectExpr(
        "*", "(zeroifnull(settled.parity) + flips) % 2 = 0 AS ends"
    )
    lines = _add_running_aggregate(
        lines, "n_ended", "sum", "int(ends)", "zeroifnull({}) + {}"
    )
    concat_sql = rf"array_join(sort_array(collect_list(struct({_LINE_POSITION}, value))).value, '\n')"
    grouped = lines.groupBy("file", F.expr("n_ended - int(ends) AS record_no"))
    record_aggs = named(
        place=f"min({_LINE_POSITION})", value=concat_sql, whole="any(ends)"
    )
    records = checkpoint(grouped.agg(*record_aggs))
    if unclosed := records.where("NOT whole").select("file", "record_no").first():
        raise InputError(
            f"{unclosed.file}: a quote in record {unclosed.record_no + 1} is never closed"
        )
    return records


def _add_running_aggregate(
    lines: DataFrame, name: str, agg_func: str, expr: str, merge_sql: str
) -> DataFrame:
    """Add a running aggregate over each file's lines, computed in parallel per input split.

    ``merge_sql`` is a template that combines the aggregate of the preceding splits (null if there
    are none) with the running aggregate within the current split.
    """
    split_key = ["file", "split_start"]
    split_totals = lines.groupBy(*split_key).agg(*named(total=f"{agg_func}({expr})"))
    file_window = Window.partitionBy("file").orderBy("split_start")
    preceding_agg = F.expr(f"{agg_func}(total)").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    local_agg = F.expr(f"{agg_func}({expr})").over(
        Window.partitionBy(*split_key).orderBy("read_order")
    )
    joined = lines.withColumn("own", local_agg).join(
        split_totals.withColumn("earlier", preceding_agg), split_key
    )
    return checkpoint(
        joined.selectExpr(
            *lines.columns, f"{merge_sql.format('earlier', 'own')} {name}"
        )
    )
