"""Population structure of the filtered array: linkage disequilibrium (LD), kinship and ancestry."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import kinship, linkage
from cohortloom.operators.components import (
    explode_components,
    compute_principal_components,
)
from cohortloom.operators.genetic_models import get_consensus_labels, classify_ancestry
from cohortloom.plans.analysis import compute_group_components
from cohortloom.queries import build_standard_study


def ld_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of filtered array variants that are in LD and within 50 kb of each other."""
    return linkage.find_correlated_pairs(
        build_standard_study(spark, folder).filtered_array
    )


def ld_prune(spark: SparkSession, folder: str) -> DataFrame:
    """LD-prune the filtered array so that no two nearby variants are correlated."""
    return linkage.prune(build_standard_study(spark, folder).filtered_array)


def kinship_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of cohort samples that are duplicates or first- or second-degree relatives."""
    return kinship.find_related_pairs(
        build_standard_study(spark, folder).filtered_array
    )


def family_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the cohort into families, the connected components of first-degree relatives."""
    return kinship.cluster_families(build_standard_study(spark, folder).filtered_array)


def unrelated_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Select an unrelated subset of the cohort for models that assume independent samples."""
    return kinship.select_unrelated_samples(
        build_standard_study(spark, folder).filtered_array
    )


def genotype_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top principal components of the filtered array over the whole cohort."""
    study = build_standard_study(spark, folder)
    return explode_components(
        compute_principal_components(study.filtered_array, study.analysis.n_components)
    )


def loco_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Compute leave-one-chromosome-out (LOCO) principal components per ancestry group."""
    components = compute_group_components(build_standard_study(spark, folder))
    return explode_components(components, "group AS superpopulation", "left_out_chr")


def ancestry_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each array sample's genotype-predicted ancestry group and its delivered label."""
    study = build_standard_study(spark, folder)
    labels = get_consensus_labels(study.tables["array_samples"], study.ancestry)
    return classify_ancestry(study.array(labels).autosomes())
