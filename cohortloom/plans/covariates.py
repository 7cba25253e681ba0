"""Publish the covariate table and sample list, and update a stored table incrementally."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.cases import severe_outcomes, build_timeline
from cohortloom.operators.cohort import (
    build_covariate_table,
    drop_unobserved_phenotypes,
    repeated_ids,
)
from cohortloom.operators.records import label_records
from cohortloom.session import checkpoint, run_concurrently
from cohortloom.sources.assembly import write_files
from cohortloom.sources.parquet import write_table
from cohortloom.sources.publication import Output, new_table_path
from cohortloom.sources.text import format_tsv_line
from cohortloom.sources.versioned import N_BUCKETS, VersionedTable
from cohortloom.study import Study

log = logging.getLogger(__name__)


def covariates_output(root: str) -> Output:
    return Output(f"{root}/covariates/covariates")


def publish_covariates(
    study: Study, root: str, fingerprint: str | None = None, observed_only: bool = False
) -> Output:
    """Write ``covariates.tsv`` and ``iids.txt`` to ``<root>/covariates``, and a typed Parquet copy.

    ``observed_only`` leaves out the columns of phenotypes without any case. Lines of an ancestry
    file that have no integer id go to the table ``quarantine``. The output's record counts them and
    the ancestry ids that repeat, each of which repeats a person, and has a digest of the id list.
    """
    output = covariates_output(root)
    contents = {
        "table": new_table_path(),
        "covariates": output.file("covariates.tsv"),
        "iids": output.file("iids.txt"),
    }
    table_path, tsv_path, ids_path = (
        f"{output.root}/{name}" for name in contents.values()
    )
    covariates = study.covariates
    if observed_only:
        covariates = drop_unobserved_phenotypes(
            checkpoint(covariates), study.rule.phenotypes
        )
    output.withdraw()

    def write_covariates() -> list:
        stored = write_table(covariates, table_path)
        lines = stored.select("IID", format_tsv_line(stored).alias("line")).selectExpr(
            r"stack(2, 0, line, 1, concat(IID, '\n')) AS (file_no, data)"
        )
        headers = {tsv_path: ("\t".join(stored.columns) + "\n").encode(), ids_path: b""}
        digest = (
            stored.select("IID")
            .distinct()
            .selectExpr("count(*)", "bit_xor(xxhash64(IID))")
        )
        return run_concurrently(
            study.spark, lambda: write_files(headers, lines)[0], digest.first
        )

    def write_quarantine() -> int:
        if not (ancestry_file := study.tables.ancestry_file):
            return 0
        contents["quarantine"] = new_table_path()
        return write_table(
            ancestry_file.rejected, f"{output.root}/{contents['quarantine']}"
        ).count()

    (n_rows, cohort_digest), n_duplicate_ids, n_rejected = run_concurrently(
        study.spark,
        write_covariates,
        repeated_ids(study.ancestry).count,
        write_quarantine,
    )
    log.info("wrote %d covariate rows; %d ancestry ids repeat", n_rows, n_duplicate_ids)
    if n_rejected:
        log.warning(
            "%d ancestry lines have no integer id and are quarantined", n_rejected
        )
    output.finish(
        contents,
        fingerprint,
        schema=covariates.schema.toDDL(),
        cohort=cohort_digest,
        n_rows=n_rows,
        n_repeated_ancestry_ids=n_duplicate_ids,
        n_rejected_ancestry_lines=n_rejected,
    )
    return output


def read_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Read the covariate table published under ``root``."""
    output = covariates_output(root)
    return spark.read.schema(output.record()["schema"]).parquet(output.path("table"))


class CovariateStore:
    """An incrementally updated covariate table.

    The store keeps a compacted timeline of all records so far, so a batch never rereads historical
    record tables. A merge reads only the buckets of the persons in the batch, and writes only
    changed rows. Merges are idempotent, so a batch can be replayed after an interruption.
    Persons, ancestry and concept sets are assumed not to change after the initial load.
    """

    def __init__(self, study: Study, folder: str, n_buckets: int = N_BUCKETS) -> None:
        self.study, spark = study, study.spark
        self.table = VersionedTable(
            spark, f"{folder}/covariates", ["IID"], ["IID"], n_buckets
        )
        self._timeline = VersionedTable(
            spark, f"{folder}/timeline", (), ["person_id"], n_buckets
        )

    def merge(self, records: DataFrame) -> None:
        """Merge a batch of new records with the same schema as ``Study.records``."""
        timeline = self._timeline
        eligible = self.study.eligible
        # The table lags behind the timeline before the initial load and after an interrupted merge.
        in_sync = self.table.last_batch == f"timeline-{timeline.version}"
        timeline.commit(build_timeline(label_records(records, self.study.lookup)))
        if in_sync:
            affected_persons = eligible.join(
                timeline.latest_keys(), "person_id", "left_semi"
            )
            current = self._covariates(affected_persons, timeline.touched_rows())
            previous = self.table.read(buckets=timeline.touched_buckets)
            updates = self._compare(current, previous).where("changed").drop("changed")
        else:
            updates = self._covariates(eligible, timeline.read())
        self.table.commit(
            updates, f"timeline-{timeline.version}", replace_all=not in_sync
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return all rows, with ``changed`` flagging age or phenotype changes since ``version``."""
        return self._compare(self.table.read(), self.table.read(version))

    def _covariates(self, persons: DataFrame, timeline: DataFrame) -> DataFrame:
        rule = self.study.rule
        outcomes = severe_outcomes(timeline, rule)
        return build_covariate_table(
            persons, self.study.ancestry, outcomes, rule.phenotypes
        )

    def _compare(self, current: DataFrame, previous: DataFrame) -> DataFrame:
        values_expr = f"struct(AGE, {', '.join(self.study.rule.phenotypes)})"
        previous_values = previous.selectExpr(
            "IID", f"{values_expr} AS before"
        ).distinct()
        return current.join(previous_values, "IID", "left").selectExpr(
            *current.columns, f"NOT ({values_expr} <=> before) AS changed"
        )
