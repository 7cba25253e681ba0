"""The command line: severe-illness cohorts and genotype quality control on Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import InputError, NotPublishedError, SettingsError
from cohortloom.plans import imports
from cohortloom.plans.analysis import write_analysis
from cohortloom.plans.covariates import CovariateStore, publish_covariates
from cohortloom.plans.study_run import RunConfig, StudyRun
from cohortloom.queries import (
    association,
    cohort,
    genotypes,
    publishing,
    records,
    streams,
    structure,
)
from cohortloom.session import build_session
from cohortloom.settings import CaseRule
from cohortloom.sources.tables import Tables
from cohortloom.streaming import records as record_streams
from cohortloom.streaming.variants import follow_wgs
from cohortloom.study import Study

_IMPORTERS = {
    "ancestry": imports.import_ancestry,
    "array": imports.import_array,
    "shards": imports.import_shards,
}
_STREAMING_JOBS = {
    "severe-events": record_streams.follow_severe_events,
    "severe-cases": record_streams.follow_severe_cases,
    "cohort-counts": record_streams.follow_cohort_counts,
    "weekly-counts": record_streams.follow_weekly_counts,
    "wgs": follow_wgs,
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, InputError, NotPublishedError, SettingsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``cohortloom.queries`` that take a session and a folder, by name."""
    modules = (records, cohort, genotypes, publishing, structure, association, streams)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def _run(options: argparse.Namespace) -> None:
    """Publish the covariates, both filtered genotype sets and the hand-off document."""
    config = _read_config(options.config)
    run = StudyRun(build_session(), config, options.resume)
    run.publish_all()
    print(run.write_handoff() if config.plink_files else run.root)


def _analyse(options: argparse.Namespace) -> None:
    """Run the association analysis that a configuration declares."""
    config = _read_config(options.config)
    write_analysis(StudyRun(build_session(), config).study, options.output)


def _covariates(options: argparse.Namespace) -> None:
    """Publish the covariate table and the sample list alone."""
    study = _build_study(options)
    output = publish_covariates(
        study, options.output, observed_only=options.observed_only
    )
    print(output.path("covariates"))


def _refresh(options: argparse.Namespace) -> None:
    """Merge newly loaded records into a stored covariate table."""
    study = _build_study(options)
    store = CovariateStore(study, options.output)
    loaded = study.records
    if options.since:
        if store.table.version == 0:
            raise SettingsError(
                "a new store needs all records; leave out --since the first time"
            )
        loaded = loaded.where(f"loaded_at >= TIMESTAMP_NTZ '{options.since}'")
    store.merge(loaded)
    print(f"{store.table.folder} is at version {store.table.version}")


def _validate(options: argparse.Namespace) -> None:
    """Split the record tables into accepted and quarantined rows."""
    _show(
        imports.validate_records(_build_study(options), options.output).orderBy(
            "source", "verdict"
        )
    )


def _follow(options: argparse.Namespace) -> None:
    """Process the files that have arrived since a streaming job last ran."""
    _show(
        _STREAMING_JOBS[options.job](
            _build_study(options), options.output, options.batch_files
        )
    )


def _import(options: argparse.Namespace) -> None:
    """Turn delivered files into input tables."""
    further = {"accept_loss": options.accept_loss} if options.kind == "shards" else {}
    _IMPORTERS[options.kind](build_session(), options.source, options.output, **further)


def _query(options: argparse.Namespace) -> None:
    """Run one query with the standard parameters, and show or store its result."""
    result = discover_queries()[options.name](build_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list(options: argparse.Namespace) -> None:
    """List the queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cohortloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    tables_help = "folder of <table>.parquet inputs"

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    configured = argparse.ArgumentParser(add_help=False)
    configured.add_argument("config", help="JSON run configuration")
    on_tables = argparse.ArgumentParser(add_help=False)
    on_tables.add_argument("tables", help=tables_help)
    on_tables.add_argument("output", help="folder for the job's output and state")
    on_tables.add_argument(
        "--ancestry", help="delivered ancestry .tsv, in place of the table"
    )
    on_tables.add_argument(
        "-d", "--days", type=int, default=7, help="day threshold (default 7)"
    )
    on_tables.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="date for ages (today)",
    )

    add(_run, configured).add_argument(
        "--resume", action="store_true", help="keep finished output"
    )
    add(_analyse, configured).add_argument("output", help="new folder for the results")
    add(_covariates, on_tables).add_argument(
        "--observed-only",
        action="store_true",
        help="leave out phenotypes without a case",
    )
    add(_refresh, on_tables).add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="first load to merge (default: all)",
    )
    add(_validate, on_tables)
    follow = add(_follow, on_tables)
    follow.add_argument("--job", choices=_STREAMING_JOBS, required=True)
    follow.add_argument("--batch-files", type=int, help="files of each table per batch")
    load = add(_import)
    load.add_argument("kind", choices=_IMPORTERS)
    load.add_argument(
        "source", help="the ancestry file, the array's prefix or the shard manifest"
    )
    load.add_argument("output", help=tables_help)
    load.add_argument(
        "--accept-loss",
        action="store_true",
        help="drop further alleles and the phase of dosages",
    )
    query = add(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("tables", help=tables_help)
    query.add_argument("--output", help="new Parquet folder for the result")
    add(_list)
    return parser


def _read_config(path: str) -> RunConfig:
    try:
        return RunConfig.from_json(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, json.JSONDecodeError) as error:
        raise SettingsError(f"cannot read the configuration {path}: {error}") from error


def _build_study(options: argparse.Namespace) -> Study:
    rule = CaseRule(options.days, options.as_of)
    tables = Tables.in_folder(build_session(), options.tables)
    if options.ancestry:
        tables = tables.replacing(ancestry_predictions=options.ancestry)
    return Study(tables, rule)


def _show(frame: DataFrame) -> None:
    frame.show(50, truncate=60)
