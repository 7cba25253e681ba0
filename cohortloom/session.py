"""Spark session setup, shared scratch storage and lineage truncation."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.parquet import write_table

Materializer = Callable[[DataFrame], DataFrame]

# Variant rows are highly compressible, so even small files are worth splitting. They are also very
# wide, so the default reader batch of 4,096 rows might not fit in a task's memory.
GENOTYPE_SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.parquet.columnarReaderBatchSize": 32,
}

_VARIANT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}
_MAX_CONCURRENT_ACTIONS = 16
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. SQL options from ``settings`` or spark-submit override library defaults."""
    builder = SparkSession.builder.appName("cohortloom")
    builder = builder.config(map=_STARTUP_SETTINGS | dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, _PREFERRED_SETTINGS)
    _apply_default_settings(
        spark, {"spark.sql.shuffle.partitions": get_cpu_bound_partitions(spark)}
    )
    return spark


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str | int],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the DataFrame from ``read_fn``, with file options applied only to its scans.

    Spark takes these options from the session that opened the table, so the read uses a cloned
    session. Options already set by the user are not overridden.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    _apply_default_settings(cloned_session, settings)
    df = read_fn(cloned_session)
    return spark.createDataFrame([], df.schema).where("false").union(df)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> dict[str, str | int]:
    """Return the entries of ``settings`` that are not already set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply SQL options, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_variant_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow batch size, unless the user has configured one.

    Rows holding dosages or whole files are so wide that a default batch spans most of a partition.
    """
    return changed_settings(spark, get_unset_settings(spark, _VARIANT_BATCH_SETTINGS))


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> None:
    for name, value in get_unset_settings(spark, settings).items():
        spark.conf.set(name, value)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which is shared by all executors.

    The path comes from ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="cohortloom-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a Parquet table in a scratch folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size. It
    is deleted when the application exits.
    """
    folder = new_scratch_folder(df.sparkSession, purpose)
    materialized_df = write_table(df, folder)
    remove_at_exit(df.sparkSession, folder)
    return materialized_df


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on context exit."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield lambda df: write_table(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, path = _get_hadoop_fs_and_path(spark, folder)
        file_system.delete(path, True)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Delete an already written scratch folder at JVM exit, as later plans may still read it."""
    file_system, path = _get_hadoop_fs_and_path(spark, folder)
    file_system.deleteOnExit(path)


def _get_hadoop_fs_and_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a library object with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_cpu_bound_partitions(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound stages, which Spark would over-coalesce by size."""
    if _is_local_mode(spark):
        return get_task_slots(spark)
    return max(get_task_slots(spark), get_shuffle_partitions(spark))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        # Each action needs its own copy of the job properties, which a query mutates as it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
