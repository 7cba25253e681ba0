"""Run streaming queries over all available input.

Each job in this package processes any new files and then returns. Rerunning it with the same
folder, after a nightly load or an interruption, resumes from its checkpoint. Records can arrive
years late, so no job sets a watermark or drops late data.
"""

import posixpath
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.session import (
    changed_settings,
    get_cpu_bound_partitions,
    get_unset_settings,
)
from cohortloom.sources.versioned import VersionedTable

# Streaming state is never evicted, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# A query copies the session config at startup, so apply overrides for one query at a time.
_QUERY_START_LOCK = Lock()


def append_stream_to_table(
    stream: DataFrame,
    path: str,
    *partition_cols: str,
    settings: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_cols)
        .option("path", path)
    )
    _process_available_input(stream.sparkSession, writer, path, settings or {})
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(path)
        .select(*stream.columns)
    )


def update_table_from_stream(
    target: VersionedTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch and its ID, then read and return ``target``.

    The callback must commit to ``target``. After a restart, Spark replays the unfinished batch
    with the same ID, so commits that already succeeded are skipped.
    """
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
    )
    _process_available_input(
        stream.sparkSession, writer.outputMode(output_mode), target.folder, {}
    )
    if target.version == 0:
        process_batch(
            stream.sparkSession.createDataFrame([], stream.schema), "no-input"
        )
    return target.read()


def _process_available_input(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    settings: Mapping[str, str | int],
) -> None:
    """Process all available input, with one checkpoint per table so jobs can share a folder."""
    folder, table_name = posixpath.split(path)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoints/{table_name}")
    with _QUERY_START_LOCK:
        # State partitions are fixed on the first run and never coalesced; size them to the cluster.
        shuffle_conf = {"spark.sql.shuffle.partitions": get_cpu_bound_partitions(spark)}
        with changed_settings(
            spark,
            get_unset_settings(spark, {**_ROCKSDB_STATE_CONF, **settings})
            | shuffle_conf,
        ):
            query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
