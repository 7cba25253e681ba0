"""Materialize a DataFrame as Parquet and read it back for downstream steps."""

from pyspark.sql import DataFrame


def write_table(frame: DataFrame, path: str, **folders: str) -> DataFrame:
    """Write ``frame`` to ``path``, which must not exist yet, and read it back.

    ``folders`` maps derived partition column names to SQL expressions. The original columns stay
    in the data files, because partition values cannot distinguish an empty string from null.
    """
    partition_exprs = [
        f"{expression} AS {name}" for name, expression in folders.items()
    ]
    frame.selectExpr("*", *partition_exprs).write.partitionBy(*folders).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )
