import pytest

from cohortloom.operators import broadcasting


@pytest.fixture
def as_on_a_cluster(with_setting, many_partitions, monkeypatch):
    """Simulate cluster-scale execution by disabling broadcasts and using small Arrow batches."""
    monkeypatch.setattr(broadcasting, "BROADCAST_BYTES", 0)
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
