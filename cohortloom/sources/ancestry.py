"""Reader for the delivered ancestry file, a TSV with a header row."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.sources.schemas import require_columns
from cohortloom.sources.tsv import read_tsv


class AncestryFile(NamedTuple):
    """``predictions`` has research_id and ancestry_pred; ``rejected`` has all columns as strings."""

    predictions: DataFrame
    rejected: DataFrame


def read_ancestry_file(spark: SparkSession, path: str) -> AncestryFile:
    """Read the ancestry file by column name, rejecting rows without an integer research_id."""
    raw_df = read_tsv(spark, path)
    require_columns(
        raw_df, ["research_id", "ancestry_pred"], f"the ancestry file {path}"
    )
    research_id = F.expr("try_cast(research_id AS bigint)")
    predictions = raw_df.where(research_id.isNotNull()).select(
        research_id.alias("research_id"), "ancestry_pred"
    )
    return AncestryFile(predictions, raw_df.where(research_id.isNull()))
