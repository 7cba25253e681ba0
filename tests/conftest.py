import os
from contextlib import ExitStack

import pytest

from cohortloom.queries import build_standard_study
from cohortloom.session import build_session, changed_settings
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries a failed task once, mimicking cluster retries."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_folder() -> str:
    """Return the supplied dataset's directory, at a scale factor where every job returns rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", params=["given", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def study(spark, awkward_folder):
    return build_standard_study(spark, awkward_folder)


@pytest.fixture
def with_setting(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: value})
        )


@pytest.fixture
def many_partitions(with_setting):
    """Disable AQE partition coalescing so small test inputs stay in multiple partitions."""
    with_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
