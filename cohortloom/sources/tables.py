"""Load a study's input tables from Parquet, a catalog or delivered source files."""

import posixpath
from collections.abc import Mapping
from functools import cached_property, partial, reduce
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.session import (
    GENOTYPE_SCAN_SETTINGS,
    scan_with_settings,
    get_task_slots,
)
from cohortloom.sources import files
from cohortloom.sources.ancestry import AncestryFile, read_ancestry_file
from cohortloom.sources.concept_sets import default_concept_sets
from cohortloom.sources.schemas import SCHEMAS, arrow_schema, conform_to_schema, ddl

CATALOG_PREFIX = "table:"

_TEXT_EXTENSIONS = (".tsv", ".tsv.gz", ".txt")
_SPLITS_PER_SLOT = 4
_VARIANT_TABLES = ("array_variants", "wgs_variants", "wgs_deliveries")


class Tables:
    """Input tables by name, each loaded lazily and validated against its schema.

    A location is a Parquet file or folder, ``table:<name>`` for a catalog table, or a DataFrame.
    ``ancestry_predictions`` may also be the raw TSV file. ``condition_hierarchy`` and
    ``procedure_hierarchy`` together can replace ``concept_hierarchy``, and ``concept_sets``
    defaults to the built-in sets.
    """

    def __init__(
        self, spark: SparkSession, locations: Mapping[str, str | DataFrame]
    ) -> None:
        if unknown := sorted(set(locations) - set(SCHEMAS)):
            raise InputError(
                f"unknown input table(s) {unknown}; the inputs are {list(SCHEMAS)}"
            )
        self.spark = spark
        self.locations = dict(locations)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Discover the tables stored in ``folder`` as ``<name>.parquet``."""
        root = files.qualified(folder).rstrip("/")
        paths = {name: f"{root}/{name}.parquet" for name in SCHEMAS}
        return cls(
            spark, {name: path for name, path in paths.items() if files.exists(path)}
        )

    def replacing(self, **locations: str | DataFrame) -> "Tables":
        """Return a copy with the given table locations overridden."""
        return Tables(self.spark, self.locations | locations)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Load the tables eagerly to fail fast on a missing table or column."""
        for name in names:
            self._opened[name] = self[name]

    def path(self, name: str) -> str | None:
        """Return the table's path, or None for a catalog table, DataFrame or unconfigured table."""
        location = self.locations.get(name)
        is_path = isinstance(location, str) and not location.startswith(CATALOG_PREFIX)
        return location if is_path else None

    def source_files(self, name: str) -> list[str]:
        """List the table's files or folders. Empty for a view, since its query may change."""
        location = self.locations[name]
        if self.path(name):
            return [location]
        if isinstance(location, DataFrame):
            return []
        table = self.spark.catalog.getTable(location.removeprefix(CATALOG_PREFIX))
        is_view = table.isTemporary or table.tableType == "VIEW"
        return [] if is_view else sorted(map(unquote, self[name].inputFiles()))

    @cached_property
    def ancestry_file(self) -> AncestryFile | None:
        """The accepted and rejected lines of the ancestry input, or None if it is not text."""
        path = self.path("ancestry_predictions") or ""
        return (
            read_ancestry_file(self.spark, path)
            if path.endswith(_TEXT_EXTENSIONS)
            else None
        )

    def stream(self, name: str, batch_files: int | None = None) -> DataFrame:
        """Stream the table's existing and new Parquet files with the declared schema."""
        path = self.path(name)
        if path is None or not files.exists(path):
            raise InputError(
                f"{name} needs an existing Parquet location to be read as a stream"
            )
        schema = ddl(SCHEMAS[name])
        if files.list_data_files(path) and not _footer_matches_schema(path, name):
            schema = self.spark.read.parquet(path).schema
        # A newly delivered file may have an old modification time and must still be read.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if batch_files:
            reader = reader.option("maxFilesPerTrigger", batch_files)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        folder, file_name = posixpath.split(path)
        source_path = f"{folder}/{{{file_name}}}" if files.is_file(path) else path
        return conform_to_schema(reader.parquet(source_path), name)

    def in_short_splits(self, name: str) -> DataFrame:
        """Read a variant table in small splits to avoid straggler tasks in expensive scans."""
        split_conf = {
            "spark.sql.files.minPartitionNum": _SPLITS_PER_SLOT
            * get_task_slots(self.spark)
        }
        return self._open(name, GENOTYPE_SCAN_SETTINGS | split_conf)

    def _open(
        self, name: str, settings: Mapping[str, int] = GENOTYPE_SCAN_SETTINGS
    ) -> DataFrame:
        location = self.locations.get(name)
        if location is None:
            return self._stand_in(name)
        if isinstance(location, DataFrame):
            return conform_to_schema(location, name)
        if self.path(name) and not files.exists(location):
            raise InputError(f"{name}: {location} does not exist")
        if name == "ancestry_predictions" and self.ancestry_file:
            return self.ancestry_file.predictions
        if name in _VARIANT_TABLES:
            return scan_with_settings(
                self.spark, settings, partial(_read, name, location)
            )
        return _read(name, location, self.spark)

    def _stand_in(self, name: str) -> DataFrame:
        if name == "concept_sets":
            return default_concept_sets(self.spark)
        if name == "concept_hierarchy" and "condition_hierarchy" in self.locations:
            hierarchies = (
                self[f"{domain}_hierarchy"].withColumn("concept_domain", F.lit(domain))
                for domain in ("condition", "procedure")
            )
            return reduce(DataFrame.unionByName, hierarchies)
        raise InputError(f"the input table {name} is missing")


def _read(name: str, location: str, spark: SparkSession) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(location.removeprefix(CATALOG_PREFIX)), name
        )
    if _footer_matches_schema(location, name):
        return spark.read.schema(ddl(SCHEMAS[name])).parquet(location)
    return conform_to_schema(spark.read.parquet(location), name)


def _footer_matches_schema(path: str, table_name: str) -> bool:
    """Check the first file's footer against the declared types to avoid a schema inference job."""
    data_files = files.list_data_files(path) if files.mounted_path(path) else []
    if not data_files:
        return False
    footer_types = {
        field.name: field.type for field in pq.read_schema(data_files[0].path)
    }
    return footer_types == {
        field.name: field.type for field in arrow_schema(table_name)
    }
