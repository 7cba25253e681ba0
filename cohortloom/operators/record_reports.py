"""Reports over all health records, not only those that the study's concept sets cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.expressions import named
from cohortloom.operators.cases import daily_extremes, flag_qualifying
from cohortloom.operators.concepts import with_concept_lineage
from cohortloom.operators.records import MATCHES_CONCEPT, IS_SEVERE, ConceptLookup
from cohortloom.operators.salting import SkewAwareLookup
from cohortloom.session import checkpoint, get_cpu_bound_partitions
from cohortloom.sources.schemas import Domain, require_columns

ACCEPTED = "ok"

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.2%.
_SKETCH_BITS = 13


def compute_phenome_wide_counts(
    conditions: DataFrame,
    events: DataFrame,
    hierarchy: DataFrame,
    cohort: DataFrame,
    days: int,
) -> DataFrame:
    """Count affected persons, cases and excluded persons, treating each concept as a phenotype.

    The cohort's records are reduced to daily extremes, flagged and aggregated to one row per person
    and concept, so the vocabulary size bounds the rows per person. They are repartitioned by person
    before the hierarchy expansion, so the expanded rows are never shuffled.
    """
    cohort_lookup = SkewAwareLookup(cohort.select("person_id"), "person_id")
    events = checkpoint(cohort_lookup.join(daily_extremes(events, [])))
    coded = conditions.where("concept_id IS NOT NULL").select(
        "person_id", "concept_id", "time"
    )
    records = daily_extremes(cohort_lookup.join(coded), ["concept_id"])
    person_concepts = (
        flag_qualifying(records, events, days)
        .groupBy("person_id", "concept_id")
        .agg(*named(is_case="bool_or(qualifies)", source="'condition'"))
        .repartition(get_cpu_bound_partitions(cohort.sparkSession), "person_id")
    )
    n_severe = events.agg(F.count_distinct("person_id")).scalar()
    return (
        with_concept_lineage(person_concepts, hierarchy)
        .groupBy("person_id")
        .agg(
            *named(
                had="collect_list(lineage)",
                severe="collect_list(IF(is_case, lineage, NULL))",
            )
        )
        .selectExpr("stack(2, false, had, true, severe) AS (as_case, lineages)")
        .selectExpr(
            "as_case", "explode(array_distinct(flatten(lineages))) AS concept_id"
        )
        .groupBy("concept_id")
        .agg(*named(n_affected="count_if(NOT as_case)", n_cases="count_if(as_case)"))
        .withColumn("n_excluded", n_severe - F.col("n_cases"))
    )


def compute_comorbidity_enrichment(
    conditions: DataFrame, persons: DataFrame, phenotypes: Sequence[str]
) -> DataFrame:
    """Build a 2x2 case/control contingency table for each phenotype and condition concept.

    The odds ratio adds 0.5 to every cell (Haldane correction) to stay finite for rare concepts.
    """
    persons = checkpoint(persons.select("person_id", *phenotypes))
    count_exprs = {}
    for name in phenotypes:
        count_exprs[f"cases_{name}"] = f"count_if({name} = 1)"
        count_exprs[f"controls_{name}"] = f"count_if({name} = 0)"
    totals = persons.agg(F.struct(*named(**count_exprs))).scalar()
    stack_args = ", ".join(
        f"""'{name}', cases_{name}, totals.cases_{name} - cases_{name},
            controls_{name}, totals.controls_{name} - controls_{name}"""
        for name in phenotypes
    )
    cells = ["cases_with", "cases_without", "controls_with", "controls_without"]
    return (
        conditions.where("concept_id IS NOT NULL")
        .select("person_id", "concept_id")
        .distinct()
        .join(persons, "person_id")
        .groupBy("concept_id")
        .agg(*named(**count_exprs))
        .withColumn("totals", totals)
        .selectExpr(
            "concept_id",
            f"stack({len(phenotypes)}, {stack_args}) AS (phenotype, {', '.join(cells)})",
        )
        .where("cases_with + controls_with > 0")
        .selectExpr(
            "phenotype",
            "concept_id",
            *cells,
            """(cases_with + 0.5D) * (controls_without + 0.5D)
               / ((cases_without + 0.5D) * (controls_with + 0.5D)) AS odds_ratio""",
        )
    )


def estimate_concept_person_counts(
    records: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return exact record counts and approximate person counts per concept, including descendants.

    Builds a HyperLogLog sketch of persons per concept and rolls up the sketches instead of the ids.
    """
    concept_sketches = (
        records.where("person_id IS NOT NULL AND concept_id IS NOT NULL")
        .groupBy("source", "concept_id")
        .agg(
            *named(
                n_records="count(*)",
                sketch=f"hll_sketch_agg(person_id, {_SKETCH_BITS})",
            )
        )
    )
    return (
        with_concept_lineage(concept_sketches, hierarchy)
        .withColumn("concept_id", F.explode("lineage"))
        .groupBy(*named(concept_domain="source"), "concept_id")
        .agg(
            *named(
                n_records="sum(n_records)",
                approx_persons="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def find_heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all persons with at least ``share`` of a table's records, and none with under half that.

    A fixed-size frequent-items sketch finds them in one pass, without a shuffle by person. Its
    error is below ``share / 10``, so a threshold between the two bounds satisfies both.
    """
    threshold = 0.75 * share
    top_k = int(2 / share) + 1
    max_tracked = int(40 / share)
    return (
        records.where("person_id IS NOT NULL")
        .groupBy("source")
        .agg(
            *named(
                n_total="count(*)",
                top=f"approx_top_k(person_id, {top_k}, {max_tracked})",
            )
        )
        .selectExpr("source", "n_total", "inline(top) AS (person_id, approx_records)")
        .where(f"approx_records >= {threshold}D * n_total")
        .select("source", "person_id", "n_total", "approx_records")
    )


def build_birth_date_lookup(persons: DataFrame) -> SkewAwareLookup:
    """Build the birth date lookup used by ``with_validation_status``."""
    columns = (
        "id AS person_id",
        "id AS known_id",
        "CAST(date_of_birth AS date) AS birth_date",
    )
    return SkewAwareLookup(persons.selectExpr(*columns), "person_id")


def with_validation_status(
    df: DataFrame, domain: Domain, birth_dates: SkewAwareLookup
) -> DataFrame:
    """Add a ``verdict`` column with each record's first failed validation check, or ``ACCEPTED``."""
    require_columns(df, ["loaded_at"], domain.table)
    verdict = f"""CASE WHEN person_id IS NULL THEN 'no_person'
                       WHEN known_id IS NULL THEN 'unknown_person'
                       WHEN coalesce({domain.concept}, 0) = 0 THEN 'no_concept'
                       WHEN {domain.time} IS NULL THEN 'no_time'
                       WHEN {domain.time} < CAST(birth_date AS timestamp_ntz) THEN 'before_birth'
                       WHEN {domain.time} > loaded_at THEN 'after_load'
                       ELSE '{ACCEPTED}' END"""
    return birth_dates.join(df, "left").selectExpr(*df.columns, f"{verdict} AS verdict")


def count_by_validation_status(
    validated: DataFrame, lookup: ConceptLookup
) -> DataFrame:
    """Count rows, distinct records and severe events per source and validation status."""
    record_counts = validated.groupBy(
        "source", "verdict", "person_id", "concept_id", "time"
    ).count()
    is_severe = F.expr(f"{MATCHES_CONCEPT} AND {IS_SEVERE} AND person_id IS NOT NULL")
    return (
        record_counts.join(lookup.labels, is_severe, "left")
        .groupBy("source", "verdict")
        .agg(
            *named(
                n_rows="sum(count)",
                n_distinct="count(*)",
                n_severe="sum(IF(member_id IS NULL, 0, count))",
            )
        )
    )
