"""Error bound, accuracy and determinism tests for sketches, matching and trained models."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortloom.operators import genetic_models, risk
from cohortloom.operators.array_qc import filter_array
from cohortloom.operators.design import match_controls
from cohortloom.operators.record_reports import find_heavy_hitters
from cohortloom.operators.records import filter_severe_records
from cohortloom.queries import association, cohort, genotypes, records, structure
from cohortloom.queries.cohort_sql import COVARIATE_TABLE, MATCHING_STRATA
from cohortloom.queries.common_sql import build_query
from cohortloom.queries.genotypes_sql import VARIANT_METRICS
from cohortloom.queries.records_sql import EXACT_CONCEPT_PERSONS, EXACT_PERSON_SHARES
from tests.brute_force import area_under_curve, load_filtered_calls
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import make_array_genotypes

STRATUM = ["superpopulation", "sex_at_birth", "birth_decade"]


def test_concept_record_counts_are_exact_and_person_counts_within_tolerance(
    spark, folder
):
    exact = run_sql(folder, EXACT_CONCEPT_PERSONS).to_pandas()
    estimated = records.approx_concept_person_counts(spark, folder).toPandas()
    joined = estimated.merge(exact, on=["concept_domain", "concept_id", "n_records"])
    assert len(joined) == len(exact) == len(estimated)
    assert (
        (joined.approx_persons - joined.n_persons).abs()
        <= (0.05 * joined.n_persons).clip(2)
    ).all()


def test_heavy_hitters_respect_frequency_bounds(spark, folder):
    exact = run_sql(folder, EXACT_PERSON_SHARES).to_pandas()
    joined = exact.merge(
        records.heavy_record_persons(spark, folder).toPandas(), how="outer"
    )
    share = joined.n_records / joined.n_total
    is_reported = joined.approx_records.notna()
    assert (
        is_reported.any()
        and is_reported[share >= 0.01].all()
        and (share[is_reported] >= 0.005).all()
    )
    assert ((joined.approx_records - joined.n_records).abs() <= 0.005 * joined.n_total)[
        is_reported
    ].all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    person_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 202 = 1 THEN -2 ELSE id END AS person_id"
    heavy_hitters = find_heavy_hitters(
        spark.range(0, 400_000, 1, 7).selectExpr("'visit' AS source", person_id_expr)
    )
    assert collect_sorted_rows(heavy_hitters) == [
        ("visit", -1, 400_000, pytest.approx(4000, abs=400))
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = run_sql(folder, VARIANT_METRICS).to_pandas()
    report = genotypes.approx_variant_quantiles(spark, folder).collect()
    assert len(report) == 28
    for dataset, metric, percentile, n_variants, value in report:
        values = exact[metric][exact.dataset == dataset]
        assert n_variants == len(values)
        assert 100 * (values < value - 1e-12).mean() <= percentile + 0.5
        assert 100 * (values <= value + 1e-12).mean() >= percentile - 0.5


def test_controls_are_distributed_evenly_across_cases_within_stratum(spark, folder):
    persons = run_sql(folder, MATCHING_STRATA).to_pandas()
    matched = (
        cohort.matched_controls(spark, folder)
        .toArrow()
        .to_pandas(types_mapper=pd.ArrowDtype)
    )
    assert sorted(matched.control_id) == sorted(persons.iid[persons.y == 0])
    strata = persons.groupby(STRATUM)
    for stratum, controls in matched.groupby(STRATUM):
        members = strata.get_group(stratum)
        cases = members.iid[members.y == 1].tolist()
        controls_per_case = [(controls.case_id == case).sum() for case in cases]
        assert set(controls.control_id) == set(members.iid[members.y == 0])
        assert (controls.stratum_cases == len(cases)).all()
        assert (
            sum(controls_per_case)
            == controls.case_id.count()
            == min(len(controls), 4 * len(cases))
        )
        assert (
            not controls_per_case
            or max(controls_per_case) - min(controls_per_case) <= 1
        )


def test_matching_is_independent_of_partitioning(spark):
    def run_matching(n_partitions: int) -> list[tuple]:
        persons = spark.range(3000).repartition(n_partitions)
        columns = [
            "'EUR' AS superpopulation",
            "0 AS sex_at_birth",
            "1950 AS birth_decade",
        ]
        strata = persons.selectExpr("id AS person_id", *columns, "id < 90 AS is_case")
        return collect_sorted_rows(match_controls(strata))

    assert run_matching(1) == run_matching(5)


def test_ancestry_classifier_is_accurate_on_held_out_samples(spark, given_folder):
    result = structure.ancestry_classifier(spark, given_folder)
    labels_sql = """SELECT iid, (SELECT if(count(DISTINCT label) = 1, min(label), NULL)
                             FROM (SELECT trim(upper(ancestry_pred)) AS label
                                   FROM ancestry_predictions WHERE research_id = iid)
                            ) AS given_label
                FROM array_samples"""
    assert_same_table(
        result.select("iid", "given_label"), run_sql(given_folder, labels_sql)
    )
    result = result.toPandas()
    labelled = result.dropna(subset="given_label")
    assert result.predicted_label.isin(labelled.given_label).all()
    assert (labelled.given_label == labelled.predicted_label).mean() >= 0.9


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["A", "A", "B", "B", None], ["A", "A", "B", "B", "B"]),
        (["A", "A", "B", "ONLY", None], ["A", "A", "ONLY", "B", "ONLY"]),
        (["A", None, None, None, None], [None, "A", "A", "A", "A"]),
        ([None] * 5, [None] * 5),
    ],
)
def test_ancestry_prediction_excludes_own_label(spark, labels, expected):
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "iid long, given_label string"
    )
    result = genetic_models.classify_ancestry(
        make_array_genotypes(spark, [[0, 0, 2, 2, 2]] * 9, None, labels_df)
    )
    assert [predicted for *_, predicted in collect_sorted_rows(result)] == expected


def test_polygenic_score_ranks_held_out_cases_above_controls(spark, given_folder):
    result = (
        association.polygenic_score(spark, given_folder).toPandas().set_index("iid")
    )
    outcomes = (
        run_sql(given_folder, COVARIATE_TABLE)
        .to_pandas()
        .groupby("IID")
        .INFLUENZA.first()
    )
    assert sorted(result.index) == sorted(
        load_filtered_calls(given_folder, "array")[1].columns
    )
    assert (
        result.outcome.fillna(-1).tolist() == outcomes[result.index].fillna(-1).tolist()
    )
    assert result.score.notna().all()
    assert area_under_curve(result.dropna().score, result.dropna().outcome) >= 0.65


def test_polygenic_score_is_independent_of_own_outcome_and_partitioning(study):
    def compute_scores(own_outcome: int, n_partitions: int) -> dict[int, float]:
        outcome_expr = f"IF(person_id = 1, {own_outcome}, INFLUENZA) AS outcome"
        outcomes = study.participants.selectExpr("person_id AS iid", outcome_expr)
        folds = genetic_models.with_folds(outcomes)
        array = filter_array(study.array(folds), study.limits)
        array = replace(array, variants=array.variants.repartition(n_partitions))
        scored = genetic_models.compute_polygenic_scores(
            array, genetic_models.fit_variant_weights(array)
        )
        return dict(collect_sorted_rows(scored.select("iid", "score")))

    scores_as_case = compute_scores(1, 1)
    scores_as_control = compute_scores(0, 5)
    assert scores_as_case[1] == scores_as_control[1]
    assert scores_as_case != scores_as_control


def test_risk_model_is_calibrated_and_discriminates_on_held_out_persons(
    spark, given_folder
):
    result = records.severity_risk_model(spark, given_folder)
    outcomes_sql = build_query(
        """
        SELECT person_id, (count(ts) > 0)::int AS outcome FROM eligible LEFT JOIN severe
        USING (person_id) GROUP BY person_id HAVING count(*) FILTER (ts < '2019-01-01') = 0"""
    )
    assert_same_table(result.drop("risk"), run_sql(given_folder, outcomes_sql))
    result = result.toPandas()
    assert result.risk.between(0, 1).all()
    assert area_under_curve(result.risk, result.outcome) >= 0.6
    assert result.risk.mean() == pytest.approx(result.outcome.mean(), abs=0.03)


def test_risk_is_independent_of_own_outcome_and_post_cutoff_records(study):
    cutoff = records.RISK_CUTOFF
    at_risk = risk.select_persons_at_risk(
        study.eligible, filter_severe_records(study.labelled), cutoff
    )
    person_id = at_risk.agg(F.max("person_id")).first()[0]
    flipped_outcome = F.expr(f"IF(person_id = {person_id}, 1 - outcome, outcome)")
    flipped_df = at_risk.withColumn("outcome", flipped_outcome)
    pre_cutoff_df = study.records.where("year(time) < 2019").repartition(3)
    before = dict(
        collect_sorted_rows(
            risk.predict_risk(at_risk, study.records, cutoff).drop("outcome")
        )
    )
    after = dict(
        collect_sorted_rows(
            risk.predict_risk(flipped_df, pre_cutoff_df, cutoff).drop("outcome")
        )
    )
    assert before[person_id] == after[person_id]
    assert before != after
