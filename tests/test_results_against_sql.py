"""Compare every query that has a uniquely defined result with its reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortloom.cli import discover_queries
from cohortloom.session import changed_settings
from tests.comparing import assert_same_table, run_sql

AREAS = (
    "records",
    "cohort",
    "genotypes",
    "publishing",
    "structure",
    "association",
    "streams",
)
# Results must not depend on DST transitions in the synthetic data or on Arrow batch boundaries.
SPARK_CONF = {
    "spark.sql.session.timeZone": "Europe/Berlin",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}
QUERIES = discover_queries()
STATEMENTS = {
    name.lower(): sql
    for area in AREAS
    for name, sql in vars(
        importlib.import_module(f"cohortloom.queries.{area}_sql")
    ).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Yield futures for the selected queries, run concurrently as none saturates the machine."""
    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    with changed_settings(spark, SPARK_CONF), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folder, name):
    expected = run_sql(folder, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
