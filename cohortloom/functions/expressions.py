"""SQL expressions shared by the operators.

Most functions take and return SQL strings for use with ``selectExpr``, ``where`` and ``F.expr``.
Timestamps are ``timestamp_ntz`` and a day is 24 hours, so the session time zone has no effect.
"""

from collections.abc import Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.settings import AUTOSOMES


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sql_string_list(names: Iterable[str]) -> str:
    """Format names, such as phenotypes or chromosomes, as SQL string literals without escaping."""
    return ", ".join(f"'{name}'" for name in names)


def upper_case(text: str) -> str:
    """Uppercase Unicode text. ASCII bypasses Spark's case tables, which take seconds to load."""
    ascii_upper = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"IF(octet_length({text}) > length({text}), upper({text}), {ascii_upper})"


def epoch_day(timestamp: str) -> str:
    """Return the date of ``timestamp`` as days since the Unix epoch."""
    return f"unix_date(CAST({timestamp} AS date))"


def add_days(timestamp: str, days: int | str) -> str:
    return f"({timestamp} + make_dt_interval({days}))"


def floor_days_between(end: str, start: str) -> str:
    """Return ``end - start`` in days, rounded down: one second before ``start`` gives -1."""
    floor_offset = (
        f"IF({end} < {start}, INTERVAL '86399.999999' SECOND, INTERVAL '0' SECOND)"
    )
    return f"int(({end} - {start} - {floor_offset}) DIV INTERVAL '1' DAY)"


IS_AUTOSOME = f"chr IN ({sql_string_list(AUTOSOMES)})"
