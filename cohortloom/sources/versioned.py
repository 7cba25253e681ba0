"""A versioned Parquet table with atomic appends and upserts, for incremental jobs.

Each commit writes only its own rows to a new folder, followed by a small version manifest listing
the table's folders. A failure between the two steps leaves the previous version readable, and
older versions remain available.

Rows are hash-partitioned into buckets. Jobs read, and commits compact, only the buckets affected
by a load.
"""

import posixpath
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.errors import NotPublishedError
from cohortloom.sources import files
from cohortloom.sources.publication import new_table_path

MAX_PARTS = 16
N_BUCKETS = 32


class VersionedTable:
    """A versioned table that supports a single writer at a time.

    With a ``key``, commits upsert, replacing all existing rows with a matching key. Without one,
    they append. ``bucket_by`` must be a subset of the key, if any. ``n_buckets`` is fixed by the
    first commit, and tables with the same bucket count and bucket columns are co-partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        n_buckets: int = N_BUCKETS,
    ) -> None:
        self.spark = spark
        self.folder = files.qualified(folder)
        self.key = list(key)
        self.bucket_by = list(bucket_by)
        self.n_buckets = self._state()["n_buckets"] if self.version else n_buckets

    @property
    def version(self) -> int:
        """The number of commits so far."""
        names = [
            info.base_name for info in files.list_data_files(f"{self.folder}/versions")
        ]
        return int(posixpath.splitext(names[-1])[0]) if names else 0

    @property
    def last_batch(self) -> str | None:
        """The batch ID of the last commit."""
        return self._state()["batch"] if self.version else None

    @property
    def bucket(self) -> Column:
        """The expression that computes a row's hash bucket."""
        return F.pmod(F.xxhash64(F.lit(0), *self.bucket_by), F.lit(self.n_buckets))

    @property
    def touched_buckets(self) -> set[str]:
        """The buckets that received rows in the last commit."""
        return {posixpath.basename(part) for part in self._state()["added"]}

    def read(
        self, version: int | None = None, buckets: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally pruned to ``buckets``."""
        manifest = self._state(version)
        parts = (
            manifest["parts"]
            if buckets is None
            else _filter_by_buckets(manifest["parts"], buckets)
        )
        return self._merge(parts, manifest["schema"])

    def latest_keys(self) -> DataFrame:
        """Return the distinct ``bucket_by`` values of the rows added by the last commit."""
        manifest = self._state()
        return (
            self._merge(manifest["added"], manifest["schema"])
            .select(*self.bucket_by)
            .distinct()
        )

    def touched_rows(self) -> DataFrame:
        """Return all rows, old and new, whose ``bucket_by`` values appear in the last commit."""
        bucket_rows = self.read(buckets=self.touched_buckets)
        return bucket_rows.join(self.latest_keys(), self.bucket_by, "left_semi")

    def commit(
        self, df: DataFrame, batch: str | None = None, replace_all: bool = False
    ) -> None:
        """Commit ``df``. Replaying the last ``batch``, e.g. after a restart, is a no-op."""
        if batch is not None and batch == self.last_batch:
            return
        version = self.version
        parts = [] if replace_all or version == 0 else self._state()["parts"]
        added_parts = self._write(df)
        touched_buckets = map(posixpath.basename, added_parts)
        if to_compact := {
            name
            for name in touched_buckets
            if len(_filter_by_buckets(parts, [name])) >= MAX_PARTS
        }:
            retained_parts = [
                part for part in parts if posixpath.basename(part) not in to_compact
            ]
            parts = self._write(self.read(buckets=to_compact)) + retained_parts
        manifest = {
            "batch": batch,
            "n_buckets": self.n_buckets,
            "parts": parts + added_parts,
            "added": added_parts,
            "schema": df.schema.jsonValue(),
        }
        files.write_json(self._version_path(version + 1), manifest)

    def _write(self, df: DataFrame) -> list[str]:
        """Write one part per non-empty bucket and return their relative paths."""
        folder = new_table_path()
        rebalanced = df.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        rebalanced.write.partitionBy("bucket").parquet(f"{self.folder}/{folder}")
        data_files = files.list_data_files(f"{self.folder}/{folder}")
        return sorted({f"{folder}/{info.path.split('/')[-2]}" for info in data_files})

    def _version_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:012}.json"

    def _state(self, version: int | None = None) -> dict:
        path = self._version_path(self.version if version is None else version)
        if not files.exists(path):
            raise NotPublishedError(f"{self.folder} has no such version yet")
        return files.read_json(path)

    def _merge(self, parts: Sequence[str], schema: dict) -> DataFrame:
        """Read ``parts`` and apply upserts. Parts must be ordered oldest first in each bucket."""
        reader = self.spark.read.schema(StructType.fromJson(schema))
        paths_by_write = defaultdict(list)
        for part in parts:
            paths_by_write[posixpath.dirname(part)].append(f"{self.folder}/{part}")
        if not self.key or len(paths_by_write) <= 1:
            return reader.parquet(
                *(path for paths in paths_by_write.values() for path in paths)
            )
        base, *updates = (
            reader.parquet(*paths).selectExpr("*", f"{i} AS _part")
            for i, paths in enumerate(paths_by_write.values())
        )
        changes = reduce(DataFrame.union, updates)
        latest_per_key = changes.groupBy(*self.key).agg(F.max("_part").alias("_part"))
        return (
            base.join(latest_per_key, self.key, "left_anti")
            .unionByName(
                changes.join(latest_per_key, [*self.key, "_part"], "left_semi")
            )
            .select(*(field["name"] for field in schema["fields"]))
        )


def _filter_by_buckets(parts: Sequence[str], buckets: Collection[str]) -> list[str]:
    return [part for part in parts if posixpath.basename(part) in buckets]
