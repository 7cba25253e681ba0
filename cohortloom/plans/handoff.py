"""The handoff manifest that lists a run's outputs for an external association workflow."""

import json
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import NotPublishedError
from cohortloom.plans.covariates import covariates_output
from cohortloom.plans.genotype_sets import ARRAY_NAME, array_output, wgs_output
from cohortloom.settings import AUTOSOMES, AnalysisSettings, sort_chromosomes
from cohortloom.sources import bed, files, shards
from cohortloom.sources.publication import Output


def write_handoff(
    root: str,
    analysis: AnalysisSettings,
    chromosomes: Sequence[str] = AUTOSOMES,
    array_name: str = ARRAY_NAME,
) -> str:
    """Write ``<root>/handoff.json`` and return its path.

    The covariates must be published, and every genotype set as files that the workflow can read.
    """
    # Keys are the association workflow's input names. It expects booleans and numbers as strings.
    manifest = {
        "gwas.covariates_file": _to_path_or_uri(
            covariates_output(root).path("covariates")
        ),
        "gwas.loco_pca": json.dumps(analysis.loco_pca),
        "gwas.gwas_software": analysis.software,
        "gwas.split_categorical_covariates": json.dumps(analysis.split_categorical),
        "gwas.finemap": json.dumps(analysis.fine_mapping),
        "gwas.covariates": analysis.covariates,
        "gwas.groupby": [analysis.group_by],
        "gwas.meta_exclude": analysis.excluded_groups,
        "gwas.phenotypes": [analysis.phenotype],
        "gwas.npcs": json.dumps(analysis.n_components),
        "gwas.maf": json.dumps(analysis.min_maf),
        "gwas.genotypes": _build_manifest_entry(
            array_output(root, array_name), "all", bed.EXTENSIONS
        ),
        "gwas.imputed_genotypes": [
            _build_manifest_entry(wgs_output(root, name), name, shards.ENDINGS)
            for name in sort_chromosomes(chromosomes)
        ],
    }
    path = f"{root}/handoff.json"
    files.write_json(path, manifest)
    return path


def _build_manifest_entry(
    output: Output, chromosome: str, extensions: Sequence[str]
) -> dict[str, Any]:
    metadata = output.record()
    if missing := [f".{ext}" for ext in extensions if ext not in metadata["contents"]]:
        raise NotPublishedError(
            f"{output.prefix} lacks {', '.join(missing)}; set plink_files"
        )
    return {
        "chr": chromosome,
        **{
            ext: _to_path_or_uri(f"{output.root}/{metadata['contents'][ext]}")
            for ext in extensions
        },
        "path": output.file(output.name),
        "n_variants": metadata["n_variants"],
        "n_samples": metadata["n_samples"],
    }


def _to_path_or_uri(uri: str) -> str:
    """Return a plain path for a mounted file and the URI otherwise, as external tools expect."""
    return files.mounted_path(uri) or uri


def read_handoff(spark: SparkSession, path: str) -> DataFrame:
    """Return the genotype sets in a handoff manifest, with paths relative to the output root."""
    manifest = files.read_json(path)
    entries = [("genotypes", manifest["gwas.genotypes"])]
    entries += [
        ("imputed_genotypes", entry) for entry in manifest["gwas.imputed_genotypes"]
    ]
    columns = ["chr", "path", "n_variants", "n_samples"]
    rows = [
        {"setting": setting} | {name: entry[name] for name in columns}
        for setting, entry in entries
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
