"""Job entry points, each taking a Spark session and a folder of ``<table>.parquet`` inputs.

These functions use the study's standard parameters, with ages as of ``AS_OF``. A job that publishes
files writes them to a new path under the session's shared folder and returns what it wrote.

Each module has a matching ``<module>_sql`` with reference DuckDB queries used to verify results.
That SQL follows the definitions literally, joining every record to every event.
"""

from datetime import date

from pyspark.sql import SparkSession

from cohortloom.settings import CaseRule
from cohortloom.sources.tables import Tables
from cohortloom.study import Study

AS_OF = date(2024, 1, 1)


def build_standard_study(spark: SparkSession, folder: str) -> Study:
    return Study(Tables.in_folder(spark, folder), CaseRule(as_of=AS_OF))
