"""The end-to-end workflow: publish covariates, then both genotype sets filtered to that cohort."""

import hashlib
import json
import logging
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import SparkSession

from cohortloom import __version__
from cohortloom.errors import InputError, SettingsError
from cohortloom.operators.wgs_qc import IS_SNV
from cohortloom.plans.covariates import covariates_output, publish_covariates
from cohortloom.plans.genotype_sets import (
    ARRAY_FOLDER,
    ARRAY_NAME,
    WGS_FOLDER,
    array_output,
    publish_array,
    publish_wgs,
    wgs_output,
)
from cohortloom.plans.handoff import write_handoff
from cohortloom.session import run_concurrently, small_variant_batches
from cohortloom.settings import (
    AUTOSOMES,
    AnalysisSettings,
    CaseRule,
    QcThresholds,
    sort_chromosomes,
)
from cohortloom.sources import bed, files
from cohortloom.sources.publication import Output
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.shards import Shard, ShardSet, read_manifest
from cohortloom.sources.tables import Tables
from cohortloom.study import Study

log = logging.getLogger(__name__)

_COVARIATE_INPUTS = (
    "persons",
    "ancestry_predictions",
    "concept_sets",
    "concept_hierarchy",
    *(domain.table for domain in DOMAINS.values()),
)
_SPLIT_HIERARCHY_INPUTS = ("condition_hierarchy", "procedure_hierarchy")
_ARRAY_INPUTS = ("array_variants", "array_samples")
_WGS_INPUTS = ("wgs_variants", "wgs_samples")


@dataclass(frozen=True)
class RunConfig:
    """The inputs and settings of a run.

    ``inputs`` are table locations in the format ``Tables`` accepts. ``shard_manifest`` lists the
    chromosomes to process (all autosomes by default) and may specify files that replace the WGS
    tables. ``array_prefix`` points to a PLINK file set that replaces the array tables, and
    determines the name of the published array.

    ``all_chromosomes`` also publishes X, Y, mitochondrial and unplaced variants. ``accept_loss`` is
    passed to ``PgenFile``. ``shards_per_write`` limits how many shards a failed write affects.
    ``snapshots`` sets explicit input versions, for inputs that have no files to fingerprint.
    """

    inputs: Mapping[str, str]
    output_root: str
    shard_manifest: str | None = None
    array_prefix: str | None = None
    plink_files: bool = True
    observed_only: bool = False
    all_chromosomes: bool = False
    accept_loss: bool = False
    shards_per_write: int = 6
    snapshots: Mapping[str, str] = field(default_factory=dict)
    rule: CaseRule = field(default_factory=CaseRule)
    limits: QcThresholds = field(default_factory=QcThresholds)
    analysis: AnalysisSettings = field(default_factory=AnalysisSettings)

    def __post_init__(self) -> None:
        if type(self.shards_per_write) is not int or self.shards_per_write < 1:
            raise SettingsError(
                f"shards_per_write must be positive, not {self.shards_per_write!r}"
            )

    @property
    def array_name(self) -> str:
        return posixpath.basename(self.array_prefix or ARRAY_NAME)

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> "RunConfig":
        """Build a config from parsed JSON with ``rule``, ``limits`` and ``analysis`` as objects."""

        def parse_section(name: str) -> dict[str, Any]:
            items = document.get(name, {}).items()
            return {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in items
            }

        try:
            rule = parse_section("rule")
            if "as_of" in rule:
                rule["as_of"] = date.fromisoformat(rule["as_of"])
            parameters = {
                "rule": CaseRule(**rule),
                "limits": QcThresholds(**parse_section("limits")),
                "analysis": AnalysisSettings(**parse_section("analysis")),
            }
            return cls(**{**document, **parameters})
        except (TypeError, ValueError) as error:
            raise SettingsError(
                f"the run configuration is not valid: {error}"
            ) from error


class StudyRun:
    """One run of the workflow. The constructor validates all inputs before anything is written.

    Each output records a fingerprint of its parameters and input files; for a genotype set, this
    covers its source files and the cohort ids. With ``resume``, completed outputs whose fingerprint
    still matches are skipped and listed in ``reused``. All other outputs are rebuilt, and outputs
    from earlier runs that are not part of this run are unpublished.
    """

    def __init__(
        self, spark: SparkSession, config: RunConfig, resume: bool = False
    ) -> None:
        self.spark = spark
        self.config = config
        self.resume = resume
        self.root = files.qualified(config.output_root)
        self.shards = _shards(config)
        self.chromosomes = sort_chromosomes(shard.chr for shard in self.shards)
        self.reused: set[str] = set()
        has_files = bool(self.shards[0].paths)
        self._delivered = (
            ShardSet(spark, self.shards, config.accept_loss) if has_files else None
        )

        tables = self._with_shards(Tables(spark, config.inputs), self.chromosomes)
        if config.array_prefix:
            variants, samples = bed.read_fileset(spark, config.array_prefix)
            tables = tables.replacing(array_variants=variants, array_samples=samples)
        tables.check(*_COVARIATE_INPUTS, *_ARRAY_INPUTS, *_WGS_INPUTS)
        self.study = Study(tables, config.rule, config.limits, config.analysis)

    def publish_all(self) -> None:
        self._withdraw_others()
        self.publish_covariates()
        run_concurrently(
            self.spark, lambda: self.publish_wgs(self.chromosomes), self.publish_array
        )

    def publish_covariates(self) -> None:
        config = self.config
        rule = asdict(config.rule) | {"as_of": config.rule.as_of.year}
        input_versions = self._versions(_COVARIATE_INPUTS + _SPLIT_HIERARCHY_INPUTS)
        fingerprint = _compute_fingerprint([rule, config.observed_only], input_versions)
        if not self._reuses(covariates_output(self.root), fingerprint):
            publish_covariates(self.study, self.root, fingerprint, config.observed_only)

    def publish_array(self) -> None:
        config = self.config
        prefix = self.config.array_prefix
        file_versions = prefix and [
            _list_file_metadata([f"{prefix}.{ext}" for ext in bed.EXTENSIONS])
        ]
        ids_path, cohort_digest = self._cohort()
        options = {
            "limits": config.limits,
            "plink_files": config.plink_files,
            "name": config.array_name,
            "all_chromosomes": config.all_chromosomes,
        }
        fingerprint = _compute_fingerprint(
            [cohort_digest, options], file_versions or self._versions(_ARRAY_INPUTS)
        )
        if not self._reuses(array_output(self.root, config.array_name), fingerprint):
            publish_array(
                self.study.tables,
                ids_path,
                self.root,
                fingerprint=fingerprint,
                **options,
            )

    def publish_wgs(self, chromosomes: Sequence[str]) -> None:
        """Write WGS shards in concurrent batches, publishing each batch as soon as it completes."""
        root = self.root
        plink_files = self.config.plink_files
        ids_path, cohort_digest = self._cohort()
        table_versions = [] if self._delivered else self._versions(_WGS_INPUTS)
        fingerprints = {
            shard.chr: _compute_fingerprint(
                [cohort_digest, plink_files],
                [*table_versions, _list_file_metadata(shard.paths)],
            )
            for shard in self.shards
        }
        pending = [
            name
            for name in chromosomes
            if not self._reuses(wgs_output(root, name), fingerprints[name])
        ]
        for name in pending:
            wgs_output(root, name).withdraw()

        def publish_batch(batch: Sequence[str]) -> None:
            tables = self._with_shards(self.study.tables, batch)
            publish_wgs(tables, ids_path, root, batch, plink_files, fingerprints)

        batches = batched(pending, self.config.shards_per_write)
        with small_variant_batches(self.spark):
            run_concurrently(
                self.spark, *(partial(publish_batch, batch) for batch in batches)
            )

    def write_handoff(self) -> str:
        config = self.config
        return write_handoff(
            self.root, config.analysis, self.chromosomes, config.array_name
        )

    def _withdraw_others(self) -> None:
        run_outputs = [array_output(self.root, self.config.array_name)]
        run_outputs += [wgs_output(self.root, name) for name in self.chromosomes]
        for folder in (ARRAY_FOLDER, WGS_FOLDER):
            for output in Output.sets_in(f"{self.root}/{folder}"):
                if output.prefix not in {
                    run_output.prefix for run_output in run_outputs
                }:
                    log.warning(
                        "%s is not part of this run and no longer published",
                        output.prefix,
                    )
                    output.withdraw()

    def _with_shards(self, tables: Tables, chromosomes: Sequence[str]) -> Tables:
        """Return ``tables`` with the SNVs of ``chromosomes`` read from shard files, if provided."""
        if self._delivered is None:
            return tables
        variants, samples = self._delivered.tables(chromosomes, where=IS_SNV)
        return tables.replacing(wgs_variants=variants, wgs_samples=samples)

    def _cohort(self) -> tuple[str, Any]:
        """Return the path of the published sample list and a digest of its ids."""
        output = covariates_output(self.root)
        return output.path("iids"), output.record()["cohort"]

    def _versions(self, names: Iterable[str]) -> list:
        """Return each configured input's location and version, or None if it has no version."""
        tables, versions = self.study.tables, []
        for name in (name for name in names if name in tables.locations):
            version = self.config.snapshots.get(name) or _list_file_metadata(
                tables.source_files(name)
            )
            versions.append([tables.locations[name], version] if version else None)
        return versions

    def _reuses(self, output: Output, fingerprint: str | None) -> bool:
        if not (self.resume and output.is_current(fingerprint)):
            return False
        log.info("keeping the finished output %s", output.name)
        self.reused.add(output.name)
        return True


def _list_file_metadata(paths: Sequence[str]) -> list[tuple]:
    return [
        (f.path, f.size, f.mtime_ns)
        for path in paths
        for f in files.list_data_files(path)
    ]


def _compute_fingerprint(parameters: Any, versions: list) -> str | None:
    if None in versions:
        return None
    payload = json.dumps([__version__, parameters, versions], default=str)
    return hashlib.sha256(payload.encode()).hexdigest()


def _shards(config: RunConfig) -> list[Shard]:
    if config.shard_manifest is None:
        return [Shard(name) for name in AUTOSOMES]
    shards = read_manifest(config.shard_manifest)
    non_autosomes = [shard.chr for shard in shards if shard.chr not in AUTOSOMES]
    if non_autosomes and not config.all_chromosomes:
        raise InputError(
            f"{config.shard_manifest} lists {non_autosomes}; set all_chromosomes for these"
        )
    return shards
