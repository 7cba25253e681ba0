"""Audit case assignments: evidence, supporting events and status history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import (
    epoch_day,
    named,
    add_days,
    sql_string_list,
    floor_days_between,
)
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.cases import daily_extremes, flag_qualifying, window_block
from cohortloom.operators.cohort import STATUS_NAME, unpivot_phenotypes
from cohortloom.operators.records import (
    IS_SEVERE,
    filter_phenotype_records,
    filter_severe_records,
)
from cohortloom.session import checkpoint
from cohortloom.settings import CaseRule
from cohortloom.sources.schemas import DOMAINS, require_columns

# Skew threshold: a person-day with more lookups than this is too large for a single task.
CROWDED_DAY = 250_000


def case_evidence(labelled: DataFrame, days: int) -> DataFrame:
    """Find the nearest severe event and in-window event count per timestamped phenotype record.

    The in-window count is the difference between the cumulative event counts at the window bounds,
    so each record needs three lookups instead of a join to individual events.
    """
    time_points = checkpoint(
        labelled.where("time IS NOT NULL")
        .groupBy("person_id", "time")
        .agg(
            *named(
                severe=f"bool_or({IS_SEVERE})",
                phenotypes=f"collect_set(set_name) FILTER (WHERE NOT {IS_SEVERE})",
            )
        )
    )
    lookups = (
        time_points.selectExpr(
            "*",
            f"""stack(3, -1, {add_days("time", -days)}, 0, time, 1, {add_days("time", days - 1)})
                AS (side, at)""",
        )
        .where("side = 0 OR size(phenotypes) > 0")
        .selectExpr("*", "IF(severe AND side = 0, at, NULL) AS event")
    )
    records = (
        _look_up_events(_with_time_slots(lookups))
        .where("size(phenotypes) > 0")
        .selectExpr("*", "explode(phenotypes) AS phenotype")
        .groupBy("person_id", "phenotype", "time")
        .agg(
            *named(
                before="max(before) FILTER (WHERE side = 0)",
                after="max(after) FILTER (WHERE side = 0)",
                n_in_window="greatest(sum(side * n_so_far), 0)",
            )
        )
    )
    nearest = "IF(before IS NULL OR after - time < time - before, after, before)"
    return records.selectExpr("*", f"{nearest} AS nearest").selectExpr(
        "person_id",
        "phenotype",
        "time AS record_time",
        "nearest AS nearest_severe_time",
        f"{floor_days_between('time', 'nearest')} AS gap_days",
        "n_in_window",
        "n_in_window > 0 AS qualifies",
    )


def _with_time_slots(lookups: DataFrame) -> DataFrame:
    """Add ``slot``, an ordered bucket of ``at``: by day, or by second for skewed person-days."""
    with_day = lookups.selectExpr("*", f"{epoch_day('at')} AS day")
    skewed_days = (
        with_day.groupBy("person_id", "day").count().where(f"count > {CROWDED_DAY}")
    )
    offset_seconds = (
        "IF(count IS NULL, 0, (hour(at) * 60 + minute(at)) * 60 + second(at))"
    )
    return with_day.join(
        broadcast_if_small(skewed_days), ["person_id", "day"], "left"
    ).selectExpr(*lookups.columns, f"day * 86400L + {offset_seconds} AS slot")


def _look_up_events(lookups: DataFrame) -> DataFrame:
    """Add the person's latest ``event``, next event and cumulative event count as of ``at``.

    Lookups are sorted only within their ``slot``. Values from other slots come from a window over
    a summary with one row per person and slot.
    """
    person_window = "OVER (PARTITION BY person_id ORDER BY slot)"
    slot_summary = (
        lookups.groupBy("person_id", "slot")
        .agg(*named(n="count(event)", earliest="min(event)", latest="max(event)"))
        .selectExpr(
            "person_id",
            "slot",
            f"sum(n) {person_window} - n AS n_earlier",
            f"lag(latest) IGNORE NULLS {person_window} AS before_slot",
            f"lead(earliest) IGNORE NULLS {person_window} AS after_slot",
        )
    )
    slot_window = "OVER (PARTITION BY person_id, slot ORDER BY at)"
    return lookups.join(slot_summary, ["person_id", "slot"]).selectExpr(
        *lookups.columns,
        f"n_earlier + count(event) {slot_window} AS n_so_far",
        f"coalesce(max(event) {slot_window}, before_slot) AS before",
        f"coalesce(lead(event) IGNORE NULLS {slot_window}, after_slot) AS after",
    )


def source_overlap(labelled: DataFrame, days: int) -> DataFrame:
    """Count cases per phenotype by the set of domains whose events independently qualify them."""
    flags = {
        f"by_{source}": f"array_contains(support, '{source}')" for source in DOMAINS
    }
    return (
        _case_support(labelled, days, "source")
        .groupBy("phenotype", *named(**flags))
        .agg(*named(n_cases="count(*)"))
    )


def concept_contribution(
    labelled_by_master: DataFrame, concept_sets: DataFrame, rule: CaseRule
) -> DataFrame:
    """Count cases supported, and solely supported, by each severe master concept per phenotype."""
    master_key = "struct(source AS concept_domain, master_concept_id)"
    supported_cases = (
        _case_support(labelled_by_master, rule.days, master_key)
        .selectExpr("inline(support)", "phenotype", "size(support) AS n_masters")
        .selectExpr("concept_domain", "master_concept_id", "phenotype", "n_masters")
    )
    all_combinations = concept_sets.where(IS_SEVERE).selectExpr(
        "concept_domain",
        "concept_id AS master_concept_id",
        f"explode(array({sql_string_list(rule.phenotypes)})) AS phenotype",
        "0 AS n_masters",
    )
    return (
        supported_cases.unionByName(all_combinations)
        .groupBy("concept_domain", "master_concept_id", "phenotype")
        .agg(
            *named(
                n_supported="count_if(n_masters > 0)", n_lost="count_if(n_masters = 1)"
            )
        )
    )


def _case_support(labelled: DataFrame, days: int, kind: str) -> DataFrame:
    """Return one row per case, with its qualifying kinds of severe event in the array ``support``.

    ``kind`` is a SQL expression over an event, with cardinality at most the master concept count.
    """
    records = daily_extremes(
        filter_phenotype_records(labelled).withColumnRenamed("set_name", "phenotype"),
        ["phenotype"],
    )
    events = filter_severe_records(labelled).selectExpr(
        "person_id", "time", f"{kind} AS kind"
    )
    return (
        flag_qualifying(records, events, days, by=["kind"])
        .where("qualifies")
        .groupBy("person_id", "phenotype")
        .agg(*named(support="collect_set(kind)"))
    )


def status_history(labelled: DataFrame, cohort: DataFrame, rule: CaseRule) -> DataFrame:
    """Build the status history per cohort person and phenotype, with load-time validity ranges."""
    require_columns(labelled, ["loaded_at"], "a record table")
    changes = cohort.select("person_id").join(
        _first_loads(labelled, rule), "person_id", "left"
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in rule.phenotypes)
    return (
        changes.selectExpr(
            "person_id",
            "severe_from",
            f"stack({len(rule.phenotypes)}, {stack_args}) AS (phenotype, case_from)",
        )
        .selectExpr(
            "person_id",
            "phenotype",
            """stack(3, 'control', NULL, severe_from,
                        'excluded', severe_from, case_from,
                        'case', case_from, NULL) AS (status, valid_from, valid_to)""",
        )
        .where("status = 'control' OR valid_from IS DISTINCT FROM valid_to")
    )


def _first_loads(labelled: DataFrame, rule: CaseRule) -> DataFrame:
    """Find the load times when each person first had a severe event and met each case definition.

    A record qualifies from the later of its own load time and the earliest load time of an event in
    its window. The latter uses running minimums, from the window's start to the end of a calendar
    block and from the start of the next block to the window's end.
    """
    window_start = f"{add_days('time', -rule.days)} + INTERVAL '0.000001' SECOND"
    window_end = add_days("time", rule.days - 1)
    lookups = (
        daily_extremes(labelled, ["set_name", "loaded_at"])
        .selectExpr(
            "*",
            f"posexplode(IF({IS_SEVERE}, array(time), array({window_start}, {window_end}))) AS (is_end, at)",
        )
        .selectExpr(
            "*",
            f"{window_block('at', rule.days)} AS block",
            f"IF({IS_SEVERE}, loaded_at, NULL) AS event_load",
        )
    )
    prefix_min = "min(event_load) OVER (PARTITION BY person_id, block ORDER BY at)"
    suffix_min = "min(event_load) OVER (PARTITION BY person_id, block ORDER BY at DESC)"
    matched = lookups.selectExpr(
        "*", f"IF(is_end = 1, {prefix_min}, {suffix_min}) AS partner_load"
    )
    qualifies = f"{rule.days} > 0 AND time IS NOT NULL AND partner_load IS NOT NULL"
    case_loads = {
        name: f"""min(greatest(loaded_at, partner_load))
                  FILTER (WHERE set_name = '{name}' AND {qualifies})"""
        for name in rule.phenotypes
    }
    return matched.groupBy("person_id").agg(
        *named(severe_from="min(event_load)", **case_loads)
    )


def check_recorded_ages(cases: DataFrame, persons: DataFrame) -> DataFrame:
    """Compare each ``severe_cases`` row's recorded age with the age derived from the birth date.

    The recorded age is used as the AGE covariate without validation. It is flagged ``doubtful`` if
    it is missing but could be derived, or differs from the derived age by more than a year.
    """
    birth_dates = persons.selectExpr(
        "id AS person_id", "CAST(date_of_birth AS date) AS born"
    )

    def to_yyyymmdd(column: str) -> str:
        return f"(year({column}) * 10000 + month({column}) * 100 + day({column}))"

    implied_age = (
        f"int(floor(({to_yyyymmdd('first_time')} - {to_yyyymmdd('born')}) / 10000))"
    )
    return cases.join(birth_dates, "person_id", "left").selectExpr(
        "person_id",
        "phenotype",
        "min_age AS recorded_age",
        f"{implied_age} AS implied_age",
        f"coalesce(abs(bigint(min_age) - {implied_age}) > 1, born IS NOT NULL) AS doubtful",
    )


def status_changes(
    before: DataFrame, after: DataFrame, phenotypes: Sequence[str]
) -> DataFrame:
    """Count persons by status under two definitions. Each input needs one row for every person."""

    def unpivot_statuses(persons: DataFrame, alias: str) -> DataFrame:
        values = unpivot_phenotypes(persons, ["person_id"], phenotypes)
        return values.selectExpr("person_id", "phenotype", f"{STATUS_NAME} AS {alias}")

    return (
        unpivot_statuses(before, "status_before")
        .join(unpivot_statuses(after, "status_after"), ["person_id", "phenotype"])
        .groupBy("phenotype", "status_before", "status_after")
        .agg(*named(n_persons="count(*)"))
    )
