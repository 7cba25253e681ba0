"""Identify cases: persons with a phenotype record close in time to a severe event.

With a threshold of d days, a record at time t *qualifies* if the person has a severe event at a
time s with ``t - d < s <= t + (d - 1)``. Equivalently, the gap in whole days, rounded down, is
less than d in absolute value. The window is 2d - 1 days long and asymmetric.

Records can be heavily skewed towards one person, so they are never joined pairwise with events.
Person-level queries reduce the records to a *timeline* that scales with the number of days.
Record-level queries join each record to an event summary that has one row per join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.expressions import (
    epoch_day,
    named,
    add_days,
    floor_days_between,
)
from cohortloom.operators.records import (
    IS_SEVERE,
    filter_phenotype_records,
    filter_severe_records,
)
from cohortloom.settings import CaseRule


def daily_extremes(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the first and last ``time`` of each day, per person and ``by`` group.

    A window of at least one day that contains any of a day's timestamps also contains the first or
    last of them. Reducing records, events or both in this way therefore never changes whether a
    ``by`` group has a qualifying record. Rows with a null time collapse to one row per group.
    """
    return (
        records.groupBy("person_id", *by, F.expr(f"{epoch_day('time')} AS day"))
        .agg(*named(ends="array_distinct(array(min(time), max(time)))"))
        .selectExpr("person_id", *by, "explode(ends) AS time")
    )


def build_timeline(labelled: DataFrame) -> DataFrame:
    """Reduce records to the (person_id, set_name, age, time) rows that determine status and age.

    The size per person scales with the number of days rather than the number of records. Timelines
    from separate loads can be combined with a union.
    """
    records = labelled.withColumn("age", F.expr(f"IF({IS_SEVERE}, NULL, age)"))
    return daily_extremes(records, ["set_name", "age"])


def with_severe_gap(timeline: DataFrame) -> DataFrame:
    """Add ``gap``, the days to the nearest severe event. Records qualify at thresholds above it."""
    event_time = f"IF({IS_SEVERE}, time, NULL)"
    window = "OVER (PARTITION BY person_id ORDER BY time)"
    neighbours = timeline.selectExpr(
        "*",
        f"lag({event_time}) IGNORE NULLS {window} AS before",
        f"lead({event_time}) IGNORE NULLS {window} AS after",
    )
    gap = f"least({floor_days_between('time', 'before')}, -{floor_days_between('time', 'after')})"
    return neighbours.selectExpr(
        *timeline.columns, f"IF({IS_SEVERE}, NULL, {gap}) AS gap"
    )


def severe_outcomes(timeline: DataFrame, rule: CaseRule) -> DataFrame:
    """Return one row per person with a severe event in ``timeline``; everyone else is a control.

    Each phenotype column is 1 for a case and null otherwise. ``is_case`` is true if any of them
    is 1, and ``case_age`` is the minimum age across qualifying records.
    """
    qualifies = f"gap < {rule.days}"
    case_flags = {
        name: f"max(IF({qualifies} AND set_name = '{name}', 1, NULL))"
        for name in rule.phenotypes
    }
    return (
        with_severe_gap(timeline)
        .groupBy("person_id")
        .agg(
            *named(
                is_severe=f"bool_or({IS_SEVERE})",
                is_case=f"count_if({qualifies}) > 0",
                case_age=f"min(age) FILTER (WHERE {qualifies})",
                **case_flags,
            )
        )
        .where("is_severe")
    )


def window_block(time_expr: str, days: int) -> str:
    """Build SQL that buckets a timestamp into window-length blocks; a window spans at most two."""
    return f"floor({epoch_day(time_expr)} / {max(2 * days - 1, 1)})"


def flag_qualifying(
    records: DataFrame, events: DataFrame, days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``qualifies`` flag to ``records``. Both DataFrames need ``person_id`` and ``time``.

    A record's window covers the end of one calendar block and the start of the next. It contains an
    event if and only if it contains the last event of the first block or the first event of the
    second, so events are aggregated to those two times per person and block. The join has at most
    one match per record, and including the block in the join key reduces skew on ``person_id``.

    ``by`` lists columns of ``events`` whose values are evaluated separately. Each record then gets
    one row per combination of values that has events nearby.
    """
    block = window_block("time", days)
    event_bounds = (
        events.where("time IS NOT NULL")
        .selectExpr(
            "person_id",
            *by,
            f"stack(2, {block}, time, NULL, {block} - 1, NULL, time) AS (block, here, ahead)",
        )
        .groupBy("person_id", "block", *by)
        .agg(*named(last_here="max(here)", first_ahead="min(ahead)"))
    )
    window_start = add_days("time", -days)
    window_end = add_days("time", days - 1)
    in_window = (
        f"{days} > 0 AND (last_here > {window_start} OR first_ahead <= {window_end})"
    )
    return (
        records.selectExpr("*", f"{window_block(window_start, days)} AS block")
        .join(event_bounds, ["person_id", "block"], "left")
        .selectExpr(*records.columns, *by, f"({in_window}) IS TRUE AS qualifies")
    )


def severe_cases(labelled: DataFrame, days: int) -> DataFrame:
    """Return the minimum age and earliest time of qualifying records per person and phenotype."""
    records = (
        filter_phenotype_records(labelled)
        .where("time IS NOT NULL")
        .groupBy("person_id", F.expr("set_name AS phenotype"), "time")
        .agg(*named(age="min(age)"))
    )
    return (
        flag_qualifying(records, filter_severe_records(labelled), days)
        .where("qualifies")
        .groupBy("person_id", "phenotype")
        .agg(*named(min_age="min(age)", first_time="min(time)"))
    )
