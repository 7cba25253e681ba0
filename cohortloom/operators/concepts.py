"""Concept set expansion and concept hierarchy traversal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import named, sql_string_list
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.salting import join_salted
from cohortloom.session import checkpoint
from cohortloom.settings import SEVERE

HIERARCHICAL_DOMAINS = ("condition", "procedure")


def filter_hierarchical_domains(hierarchy: DataFrame) -> DataFrame:
    """Filter to hierarchical domains and drop self-loops. Observations and visits have no descendants."""
    return hierarchy.where(
        f"concept_domain IN ({sql_string_list(HIERARCHICAL_DOMAINS)}) AND ancestor != descendant"
    )


def expand_concepts(concept_sets: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Expand each master concept to itself and its listed descendants, without recursion.

    Returns distinct (set_name, concept_domain, master_concept_id, concept_id).
    """
    masters = concept_sets.selectExpr(
        "set_name", "concept_domain", "concept_id AS master_concept_id", "concept_id"
    )
    edges = filter_hierarchical_domains(hierarchy).selectExpr(
        "concept_domain", "ancestor AS master_concept_id", "descendant AS concept_id"
    )
    descendants = masters.drop("concept_id").join(
        edges, ["concept_domain", "master_concept_id"]
    )
    return masters.unionByName(descendants).distinct()


def select_study_concept_sets(
    concept_sets: DataFrame, phenotypes: Sequence[str]
) -> DataFrame:
    """Select the concepts in the case definition: severe concepts and conditions of ``phenotypes``."""
    return concept_sets.where(
        f"""set_name = '{SEVERE}'
            OR (set_name IN ({sql_string_list(phenotypes)}) AND concept_domain = 'condition')"""
    )


def with_concept_lineage(df: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Add a ``lineage`` array of each row's ``concept_id`` and its ancestors in the ``source`` domain."""
    ancestors = (
        filter_hierarchical_domains(hierarchy)
        .groupBy(*named(source="concept_domain", concept_id="descendant"))
        .agg(*named(ancestors="collect_set(ancestor)"))
    )
    return df.join(
        broadcast_if_small(ancestors), ["source", "concept_id"], "left"
    ).selectExpr(
        *df.columns,
        "concat(array(concept_id), coalesce(ancestors, array())) AS lineage",
    )


def compute_transitive_closure(hierarchy: DataFrame) -> DataFrame:
    """Return every reachable (ancestor, descendant) pair with its shortest path length in ``hops``.

    Uses path doubling: once all distances up to n are known, any longer shortest path of up to 2n
    hops is an n-hop prefix followed by a known path. Each join doubles the search depth, and the
    loop terminates even if the hierarchy has cycles.
    """
    key_columns = ["concept_domain", "ancestor", "descendant"]
    paths = hierarchy.selectExpr(*key_columns, "1 AS hops")
    depth = 1
    while True:
        shortest_paths = checkpoint(
            paths.where("ancestor != descendant")
            .groupBy(*key_columns)
            .agg(*named(hops="min(hops)"))
        )
        prefixes = shortest_paths.where(f"hops = {depth}").selectExpr(
            "concept_domain", "ancestor", "descendant AS via"
        )
        if prefixes.isEmpty():
            return shortest_paths.selectExpr("*", "hops = 1 AS listed")
        suffixes = shortest_paths.withColumnRenamed("ancestor", "via")
        extended_paths = join_salted(prefixes, suffixes, ["concept_domain", "via"])
        paths = shortest_paths.unionByName(
            extended_paths.selectExpr(*key_columns, f"hops + {depth} AS hops")
        )
        depth *= 2
