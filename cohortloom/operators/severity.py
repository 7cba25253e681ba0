"""Extract severe events, aggregate them per person and sessionize them into episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.expressions import epoch_day, named, add_days, sql_string_list
from cohortloom.operators.records import filter_severe_records
from cohortloom.sources.schemas import DOMAINS

_SOURCE_BIT = (
    f"shiftleft(1, int(array_position(array({sql_string_list(DOMAINS)}), source)))"
)


def severe_events(labelled: DataFrame) -> DataFrame:
    """Return distinct (person_id, source, severe_start_datetime), including null timestamps."""
    return (
        filter_severe_records(labelled)
        .selectExpr("person_id", "source", "time AS severe_start_datetime")
        .dropDuplicates()
    )


def aggregate_severe_persons(labelled: DataFrame) -> DataFrame:
    """Aggregate severe events per person: distinct domain and time counts, first and last time."""
    return (
        _get_distinct_event_times(filter_severe_records(labelled))
        .groupBy("person_id")
        .agg(
            *named(
                n_sources="bit_count(bit_or(sources))",
                n_times="count(time)",
                first_time="min(time)",
                last_time="max(time)",
            )
        )
    )


def sessionize_severe_events(labelled: DataFrame, gap_days: int = 7) -> DataFrame:
    """Split each person's timestamped severe events into episodes at gaps of ``gap_days`` or more.

    An episode boundary cannot fall within a day, so events are pre-aggregated by day. Each person's
    window partition then has at most one row per calendar day, regardless of their record count.
    """
    if gap_days < 1:
        raise ValueError(f"gap_days must be at least 1, not {gap_days}")
    daily_events = (
        _get_distinct_event_times(
            filter_severe_records(labelled).where("time IS NOT NULL")
        )
        .groupBy("person_id", F.expr(f"{epoch_day('time')} AS day"))
        .agg(
            *named(
                start_time="min(time)",
                end_time="max(time)",
                n_times="count(*)",
                sources="bit_or(sources)",
            )
        )
    )
    window = "OVER (PARTITION BY person_id ORDER BY day)"
    is_same_episode = f"start_time < {add_days(f'lag(end_time) {window}', gap_days)}"
    return (
        daily_events.selectExpr("*", f"IF({is_same_episode}, 0, 1) AS opens")
        .selectExpr("*", f"int(sum(opens) {window}) AS episode_no")
        .groupBy("person_id", "episode_no")
        .agg(
            *named(
                start_time="min(start_time)",
                end_time="max(end_time)",
                n_times="sum(n_times)",
                n_sources="bit_count(bit_or(sources))",
            )
        )
    )


def _get_distinct_event_times(events: DataFrame) -> DataFrame:
    """Return distinct (person_id, time) rows with a ``sources`` bitmask of their domains."""
    return events.groupBy("person_id", "time").agg(
        *named(sources=f"bit_or({_SOURCE_BIT})")
    )
