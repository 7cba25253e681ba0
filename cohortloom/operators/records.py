"""Normalise health records from all domains to one schema and filter them by concept set.

*Records* have the columns source, person_id, concept_id, time, age, concept_name and, where the
tables provide it, loaded_at. *Labelled* records also have the set_name of a matching concept set.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.expressions import named
from cohortloom.operators.broadcasting import collect_if_small, prepare_for_join
from cohortloom.settings import SEVERE
from cohortloom.sources.schemas import DOMAINS

IS_SEVERE = f"set_name = '{SEVERE}'"
MATCHES_CONCEPT = "concept_id = member_id AND array_contains(domains, source)"

_MAX_PUSHDOWN_CONCEPTS = 2000


def union_record_tables(
    read_table: Callable[[str], DataFrame],
    sources: Sequence[str] = tuple(DOMAINS),
    further: Sequence[str] = ("loaded_at",),
) -> DataFrame:
    """Union the record tables of ``sources``; ``read_table`` may be a batch or streaming reader.

    Each extra column in ``further`` is included only if all of the tables have it.
    """
    tables = {source: read_table(DOMAINS[source].table) for source in sources}
    extra_columns = [
        name for name in further if all(name in df.columns for df in tables.values())
    ]

    def normalise_schema(source: str) -> DataFrame:
        domain = DOMAINS[source]
        has_details = "age_at_occurrence" in tables[source].columns
        return tables[source].selectExpr(
            f"'{source}' AS source",
            "person_id",
            f"{domain.concept} AS concept_id",
            f"{domain.time} AS time",
            f"{'age_at_occurrence' if has_details else 'int(NULL)'} AS age",
            f"{'t_disp_standard_concept_name' if has_details else 'string(NULL)'} AS concept_name",
            *extra_columns,
        )

    return reduce(DataFrame.union, map(normalise_schema, sources))


class ConceptLookup(NamedTuple):
    """Concept labels and a pre-filter predicate that is true for every record they can match."""

    labels: DataFrame
    may_match: str


def build_concept_lookup(members: DataFrame, by_master: bool = False) -> ConceptLookup:
    """Build the lookup for ``label_records`` from expanded concept sets.

    A record gets one label per matching set or, with ``by_master``, one per master concept.
    A short list of concepts also becomes a predicate that Spark pushes down to the record scans.
    """
    label_columns = ["set_name", "master_concept_id"] if by_master else ["set_name"]
    # Collect the domains into an array so that the join key is a single integer.
    labels = members.groupBy(*named(member_id="concept_id"), *label_columns).agg(
        *named(domains="collect_set(concept_domain)")
    )
    collected_labels = collect_if_small(labels)
    predicate = "person_id IS NOT NULL"
    if (
        collected_labels is not None
        and 0 < collected_labels.num_rows <= _MAX_PUSHDOWN_CONCEPTS
    ):
        concept_ids = sorted(set(collected_labels["member_id"].to_pylist()))
        predicate += f" AND concept_id IN ({', '.join(f'{concept}L' for concept in concept_ids)})"
    return ConceptLookup(prepare_for_join(labels, collected_labels), predicate)


def label_records(records: DataFrame, lookup: ConceptLookup) -> DataFrame:
    """Return one row per record and matching label, dropping records with a null person_id."""
    matched = records.where(lookup.may_match).join(
        lookup.labels, F.expr(MATCHES_CONCEPT)
    )
    return matched.drop("member_id", "domains")


def filter_severe_records(labelled: DataFrame) -> DataFrame:
    return labelled.where(IS_SEVERE)


def filter_phenotype_records(labelled: DataFrame) -> DataFrame:
    """Return the phenotype records; filtering on source lets Spark prune the other three tables."""
    return labelled.where(f"source = 'condition' AND NOT {IS_SEVERE}")


def distinct_phenotype_records(labelled_by_master: DataFrame) -> DataFrame:
    """Return each phenotype's distinct condition records, with the condition table's column names."""
    return (
        filter_phenotype_records(labelled_by_master)
        .selectExpr(
            "person_id",
            "set_name AS phenotype",
            "master_concept_id",
            "concept_id AS condition_concept_id",
            "concept_name",
            "age AS age_at_occurrence",
            "time AS condition_start_datetime",
        )
        .distinct()
    )
