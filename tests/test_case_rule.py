"""Test edge cases of the case definition and covariate table using handwritten rows."""

from datetime import datetime, timedelta
from random import Random

import pytest

from cohortloom.operators.case_audit import (
    check_recorded_ages,
    case_evidence,
    status_history,
)
from cohortloom.operators.cases import severe_cases, build_timeline
from cohortloom.operators.cohort import drop_unobserved_phenotypes
from cohortloom.queries.cohort import hierarchy_sensitivity
from cohortloom.settings import PHENOTYPES
from cohortloom.sources.schemas import SCHEMAS
from tests.comparing import sort_rows, collect_sorted_rows
from tests.made_up import (
    CONCEPT_SETS,
    FLU,
    ICU_STAY,
    NOON,
    PNEUMONIA,
    SEPSIS,
    condition,
    make_person,
    make_study,
    visit,
    write_tables,
)

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def collect_flu_and_age(study) -> list[tuple]:
    return collect_sorted_rows(study.covariates.select("IID", "INFLUENZA", "AGE"))


def test_window_spans_six_days_before_to_just_under_seven_days_after(spark):
    offsets = {
        -7 * DAY: False,
        -6 * DAY - TICK: False,
        -6 * DAY: True,
        -TICK: True,
        0 * DAY: True,
        6 * DAY + TICK: True,
        7 * DAY - TICK: True,
        7 * DAY: False,
    }
    study = make_study(
        spark,
        condition_occurrences=[
            condition(pid, FLU, NOON + offset) for pid, offset in enumerate(offsets)
        ],
        visit_occurrences=[visit(pid) for pid in range(len(offsets))],
    )
    expected = [(pid,) for pid, qualifies in enumerate(offsets.values()) if qualifies]
    assert (
        collect_sorted_rows(study.outcomes.where("INFLUENZA = 1").select("person_id"))
        == expected
    )
    assert (
        collect_sorted_rows(severe_cases(study.labelled, 7).select("person_id"))
        == expected
    )


@pytest.mark.parametrize("days", [0, 1, 2, 30])
def test_all_case_rule_implementations_match_brute_force_join(spark, days):
    random = Random(days)

    def draw_timestamp() -> datetime:
        hours = random.randrange(-24 * (days + 1), 24 * (days + 1)) * 6
        return (
            datetime(1970, 1, 1)
            + timedelta(hours=hours)
            + random.choice([-1, 0, 1]) * TICK
        )

    records = [
        (random.randrange(60), draw_timestamp(), random.randrange(90))
        for _ in range(400)
    ]
    events = [(random.randrange(60), draw_timestamp()) for _ in range(100)]
    study = make_study(
        spark,
        days,
        persons=[make_person(pid) for pid in range(60)],
        condition_occurrences=[
            condition(pid, FLU, time, age) for pid, time, age in records
        ],
        visit_occurrences=[visit(pid, time=time) for pid, time in events],
    )
    matched = [
        r
        for r in records
        if any(r[0] == pid and abs((r[1] - t).days) < days for pid, t in events)
    ]
    min_ages = sort_rows(
        {(pid, min(r[2] for r in matched if r[0] == pid)) for pid, _, _ in matched}
    )

    assert bool(min_ages) == (days > 0)
    assert (
        collect_sorted_rows(
            study.outcomes.where("is_case").select("person_id", "case_age")
        )
        == min_ages
    )
    assert (
        collect_sorted_rows(
            severe_cases(study.labelled, days).select("person_id", "min_age")
        )
        == min_ages
    )
    evidence_df = case_evidence(study.labelled, days).where("qualifies")
    assert collect_sorted_rows(
        evidence_df.select("person_id", "record_time")
    ) == sort_rows({r[:2] for r in matched})
    history_df = status_history(study.labelled, study.cohort, study.rule).where(
        "status = 'case'"
    )
    assert collect_sorted_rows(history_df.select("person_id")) == [
        (pid,) for pid, _ in min_ages
    ]


def test_non_cases_with_severe_events_are_excluded_from_controls(spark):
    study = make_study(
        spark,
        persons=[make_person(pid) for pid in (1, 2, 3, 4)],
        condition_occurrences=[condition(pid, FLU) for pid in (1, 2, 3, 4)],
        visit_occurrences=[
            visit(1),
            visit(2, time=NOON + 900 * DAY),
            visit(3, time=None),
        ],
    )
    assert collect_flu_and_age(study) == [
        (1, 1, 37),
        (2, None, 40),
        (3, None, 40),
        (4, 0, 40),
    ]


def test_null_case_age_does_not_fall_back_to_current_age(spark):
    study = make_study(
        spark,
        persons=[make_person(1)],
        condition_occurrences=[
            condition(1, FLU, age=None),
            condition(1, FLU, NOON - 99 * DAY),
        ],
        visit_occurrences=[visit(1)],
    )
    assert collect_flu_and_age(study) == [(1, 1, None)]


def test_single_record_can_match_two_phenotypes_and_count_as_severe_event(spark):
    study = make_study(
        spark,
        persons=[make_person(1)],
        concept_hierarchy=[
            (parent, 50, "condition") for parent in (FLU, PNEUMONIA, SEPSIS)
        ],
        condition_occurrences=[condition(1, 50)],
    )
    assert collect_sorted_rows(study.covariates.select(*PHENOTYPES)) == [
        (1, None, None, 1)
    ]
    observed_df = drop_unobserved_phenotypes(study.covariates, PHENOTYPES)
    assert observed_df.columns[4:-1] == ["INFLUENZA", "PNEUMONIA"]


def test_visit_and_grandchild_concepts_are_not_expanded_and_null_person_ids_never_match(
    spark,
):
    study = make_study(
        spark,
        persons=[make_person(1)],
        concept_hierarchy=[
            (ICU_STAY, 60, "visit"),
            (SEPSIS, 61, "condition"),
            (61, 62, "condition"),
        ],
        condition_occurrences=[
            condition(1, FLU),
            condition(1, 62),
            condition(None, FLU),
        ],
        visit_occurrences=[visit(1, 60), visit(None)],
    )
    assert collect_flu_and_age(study) == [(1, 0, 40)]
    assert study.outcomes.isEmpty()


def test_age_is_calendar_year_difference_and_eligibility_requires_exact_match(spark):
    persons = [
        make_person(1, datetime(2023, 12, 31, 23), "Male", "Man"),
        make_person(2, None),
        make_person(3, gender=None),
        make_person(4, sex="female"),
        make_person(5, gender="Man"),
        make_person(6, has_ehr=None),
    ]
    assert collect_sorted_rows(make_study(spark, persons=persons).eligible) == [
        (1, 1, 1),
        (2, None, 0),
    ]


def test_ancestry_join_drops_unmatched_keeps_duplicates_and_uppercases_labels(spark):
    study = make_study(
        spark,
        persons=[make_person(pid) for pid in (1, 2, 3)],
        ancestry_predictions=[(1, None, "eur ")] * 2
        + [(1, None, "ßi"), (2, None, None)],
    )
    assert collect_sorted_rows(
        study.covariates.select("FID", "IID", "SUPERPOPULATION")
    ) == [
        (1, 1, "EUR "),
        (1, 1, "EUR "),
        (1, 1, "SSI"),
        (2, 2, None),
    ]


def test_timeline_row_count_is_bounded_per_day(spark):
    times = [NOON + i * TICK for i in range(5000)]
    study = make_study(
        spark,
        condition_occurrences=[condition(1, FLU, time) for time in times],
        visit_occurrences=[visit(1, time=time) for time in times],
    )
    assert build_timeline(study.labelled).count() == 4


def test_flags_recorded_age_when_missing_or_off_by_more_than_one_year(spark):
    birth_date = datetime(1984, 3, 27, 23)
    next_day = datetime(1984, 3, 28)
    people = [(birth_date, 38), (next_day, 38), (birth_date, None), (None, 5)]
    study = make_study(
        spark,
        persons=[make_person(pid, dob) for pid, (dob, _) in enumerate(people)],
        condition_occurrences=[
            condition(pid, FLU, age=age) for pid, (_, age) in enumerate(people)
        ],
        visit_occurrences=[visit(pid) for pid in range(4)],
    )
    checked_df = check_recorded_ages(
        severe_cases(study.labelled, 7), study.tables["persons"]
    )
    assert collect_sorted_rows(checked_df.drop("phenotype")) == [
        (0, 38, 37, False),
        (1, 38, 36, True),
        (2, None, 37, True),
        (3, 5, None, False),
    ]


def test_transitive_closure_reclassifies_persons_with_grandchild_concepts(
    spark, tmp_path
):
    edges = [(FLU, 20), (20, 21), (SEPSIS, 30), (30, 31)]
    tables = {
        "persons": [make_person(pid) for pid in (1, 2, 3)],
        "ancestry_predictions": [(pid, None, "eur") for pid in (1, 2, 3)],
        "concept_sets": CONCEPT_SETS,
        "concept_hierarchy": [(*edge, "condition") for edge in edges],
        "condition_occurrences": [condition(1, 21), condition(2, 31)],
        "visit_occurrences": [visit(1)],
    }
    write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
    changes_df = hierarchy_sensitivity(spark, str(tmp_path)).where(
        "phenotype = 'INFLUENZA'"
    )
    assert collect_sorted_rows(changes_df.drop("phenotype")) == [
        ("control", "control", 1),
        ("control", "excluded", 1),
        ("excluded", "case", 1),
    ]
