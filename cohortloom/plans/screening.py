"""Screen the genotyped cohort for QC failures, sample swaps and duplicate samples."""

from pyspark.sql import DataFrame

from cohortloom.operators import kinship, sample_qc, sites
from cohortloom.operators.wgs_qc import filter_wgs
from cohortloom.session import run_concurrently
from cohortloom.settings import SampleLimits
from cohortloom.sources.assembly import write_files
from cohortloom.sources.parquet import write_table
from cohortloom.study import Study


def compute_study_concordance(study: Study) -> DataFrame:
    """Compute genotype concordance between the array and WGS for each person in both."""
    array_ids, wgs_ids = (
        study.tables[f"{n}_samples"].select("iid") for n in ("array", "wgs")
    )
    array, wgs = run_concurrently(
        study.spark, lambda: study.array(wgs_ids), lambda: study.wgs(array_ids)
    )
    return sites.compute_concordance(array, filter_wgs(wgs))


def screen_samples(
    study: Study, folder: str, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Write each genotyped cohort member's QC status, and the passing ids to ``iids.txt``.

    Both genotype jobs take that file as their sample list.
    """
    array, filtered, concordance = run_concurrently(
        study.spark,
        study.array,
        lambda: study.filtered_array,
        lambda: compute_study_concordance(study),
    )
    qc_results = sample_qc.determine_exclusions(
        filtered.axis.selected,
        study.sequenced.cohort_ids,
        sample_qc.compute_heterozygosity(array.autosomes()),
        sample_qc.check_sex(array, study.tables["persons"]),
        concordance,
        kinship.find_related_pairs(filtered, limits.duplicate_kinship),
        limits,
    )
    stored = write_table(qc_results, f"{folder}/verdicts")
    passing = stored.where(f"verdict = '{sample_qc.PASSED}'").orderBy("iid")
    lines = passing.selectExpr("0 AS file_no", r"concat(iid, '\n') AS data")
    write_files({f"{folder}/iids.txt": b""}, lines)
    return stored
