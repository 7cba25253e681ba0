"""Summary reports on cohort composition, ID linkage and attrition."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import named, union_by_name
from cohortloom.operators.cases import with_severe_gap
from cohortloom.operators.cohort import (
    IS_CONCORDANT,
    IS_ELIGIBLE,
    STATUS_NAME,
    unpivot_phenotypes,
)
from cohortloom.operators.records import IS_SEVERE

DAY_THRESHOLDS = (1, 3, 7, 14, 30)

_INCLUSION_RULES = {
    "all": "in_persons",
    "ehr": "has_ehr",
    "concordant": "concordant",
    "ancestry": "ancestry != 'none'",
    "array": "in_array",
    "wgs": "in_wgs",
}


def link_ids(
    persons: DataFrame,
    ancestry: DataFrame,
    array_samples: DataFrame,
    wgs_samples: DataFrame,
) -> DataFrame:
    """Return one row per ID in any input table, with its presence, eligibility and ancestry status.

    The tables are unioned and aggregated once, replacing three outer joins with a single shuffle.
    """
    source_records = union_by_name(
        persons.selectExpr(
            "id AS person_id",
            "'persons' AS seen_in",
            "has_ehr_data",
            f"{IS_CONCORDANT} AS concordant",
            f"{IS_ELIGIBLE} AS eligible",
        ),
        ancestry.selectExpr("person_id", "'ancestry' AS seen_in", "superpopulation"),
        array_samples.selectExpr("iid AS person_id", "'array' AS seen_in"),
        wgs_samples.selectExpr("iid AS person_id", "'wgs' AS seen_in"),
    )
    n_ancestry_rows = "count_if(seen_in = 'ancestry')"
    labels_agree = f"""count(superpopulation) IN (0, {n_ancestry_rows})
                AND min(superpopulation) <=> max(superpopulation)"""
    return source_records.groupBy("person_id").agg(
        *named(
            in_persons="bool_or(seen_in = 'persons')",
            has_ehr="count_if(has_ehr_data) > 0",
            concordant="count_if(concordant) > 0",
            eligible="count_if(eligible) > 0",
            ancestry=f"""CASE WHEN {n_ancestry_rows} = 0 THEN 'none' WHEN {n_ancestry_rows} = 1 THEN 'single'
                              WHEN {labels_agree} THEN 'repeated' ELSE 'conflicting' END""",
            in_array="bool_or(seen_in = 'array')",
            in_wgs="bool_or(seen_in = 'wgs')",
        )
    )


def linkage_report(linked_ids: DataFrame) -> DataFrame:
    """Count the IDs from ``link_ids`` by source table presence, eligibility and ancestry status."""
    return linked_ids.groupBy(
        "in_persons", "eligible", "ancestry", "in_array", "in_wgs"
    ).agg(*named(n_ids="count(*)"))


def attrition(linked_ids: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the persons and cases remaining after each inclusion rule, applied cumulatively."""
    conditions = list(_INCLUSION_RULES.values())
    agg_exprs, row_exprs = {}, []
    for step, criterion in enumerate(_INCLUSION_RULES, start=1):
        predicate = " AND ".join(conditions[:step])
        agg_exprs[f"persons_{step}"] = f"count_if({predicate})"
        agg_exprs[f"cases_{step}"] = f"count_if({predicate} AND is_case)"
        n_lost_expr = f"persons_{max(step - 1, 1)} - persons_{step}"
        row_exprs.append(
            f"{step}, '{criterion}', persons_{step}, {n_lost_expr}, cases_{step}"
        )
    totals = linked_ids.join(outcomes, "person_id", "left").agg(*named(**agg_exprs))
    return _unpivot_totals(
        totals, row_exprs, "step, criterion, n_persons, n_lost, n_cases"
    )


def characteristics(persons: DataFrame, phenotypes: Sequence[str]) -> DataFrame:
    """Summarise count, sex and age by phenotype and status (case, control or excluded).

    The exact median is cheap in memory here because Spark stores only one counter per distinct age.
    """
    return (
        unpivot_phenotypes(persons, ["age", "sex_at_birth"], phenotypes)
        .groupBy("phenotype", *named(status=STATUS_NAME))
        .agg(
            *named(
                n_persons="count(*)",
                n_male="count_if(sex_at_birth = 1)",
                n_with_age="count(age)",
                mean_age="avg(age)",
                sd_age="stddev_samp(age)",
                median_age="median(age)",
            )
        )
    )


def status_counts(
    members: DataFrame, phenotypes: Sequence[str], *group_columns: str
) -> DataFrame:
    """Count cases, controls and excluded persons. ``members`` has one row per person and group."""
    return (
        unpivot_phenotypes(members, ["superpopulation", *group_columns], phenotypes)
        .groupBy("phenotype", "superpopulation", *group_columns)
        .agg(
            *named(
                n_cases="count_if(value = 1)",
                n_controls="count_if(value = 0)",
                n_excluded="count_if(value IS NULL)",
            )
        )
    )


def phenotype_overlap(persons: DataFrame, phenotypes: Sequence[str]) -> DataFrame:
    """Return individual and shared case counts and the Jaccard index for each phenotype pair."""
    agg_exprs = {name: f"count_if({name} = 1)" for name in phenotypes}
    row_exprs = []
    for a, b in combinations(sorted(phenotypes), 2):
        overlap_column = f"both_{len(row_exprs)}"
        agg_exprs[overlap_column] = f"count_if({a} = 1 AND {b} = 1)"
        row_exprs.append(f"'{a}', '{b}', {a}, {b}, {overlap_column}")
    if not row_exprs:
        raise ValueError("an overlap needs at least two phenotypes")
    totals = persons.agg(*named(**agg_exprs))
    return _unpivot_totals(
        totals, row_exprs, "phenotype_a, phenotype_b, n_a, n_b, n_both"
    ).selectExpr("*", "try_divide(n_both, n_a + n_b - n_both) AS jaccard")


def window_sensitivity(
    timeline: DataFrame,
    cohort: DataFrame,
    phenotypes: Sequence[str],
    thresholds: Sequence[int] = DAY_THRESHOLDS,
) -> DataFrame:
    """Count cohort members by status at each day threshold, in a single pass over the timeline."""
    min_gap_exprs = {
        name: f"min(gap) FILTER (WHERE set_name = '{name}')" for name in phenotypes
    }
    gaps = (
        with_severe_gap(timeline)
        .groupBy("person_id")
        .agg(*named(is_severe=f"bool_or({IS_SEVERE})", **min_gap_exprs))
    )
    agg_exprs = {"n_persons": "count(*)", "n_severe": "count_if(is_severe)"}
    row_exprs = []
    for name in phenotypes:
        for days in thresholds:
            cases_column = f"cases_{len(row_exprs)}"
            agg_exprs[cases_column] = f"count_if({name} < {days})"
            row_exprs.append(
                f"'{name}', {days}, {cases_column}, n_severe - {cases_column}, n_persons - n_severe"
            )
    totals = (
        cohort.select("person_id")
        .join(gaps, "person_id", "left")
        .agg(*named(**agg_exprs))
    )
    return _unpivot_totals(
        totals, row_exprs, "phenotype, days_threshold, n_cases, n_excluded, n_controls"
    )


def _unpivot_totals(
    totals: DataFrame, row_exprs: Sequence[str], columns: str
) -> DataFrame:
    """Unpivot a single row of totals. Every output row is emitted, even if its counts are zero."""
    return totals.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"
    )
