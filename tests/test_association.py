"""Test regressions, meta-analysis and loci against naive reference implementations."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from cohortloom.operators import loci, phenome
from cohortloom.plans import analysis
from cohortloom.queries import association, build_standard_study
from cohortloom.queries.association_sql import PHENOME_SCAN_OF_LEADS, TREND_ASSOCIATION
from cohortloom.queries.cohort_sql import ANALYSIS_DESIGN_TABLE
from cohortloom.settings import AnalysisSettings
from tests.brute_force import load_filtered_calls, fit_logistic, squared_correlation
from tests.comparing import (
    assert_same_table,
    sort_rows,
    open_database,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import CAUSAL_VARIANT

TERMS = ["INTERCEPT", "AGE", "SEX_AT_BIRTH", "AGE_x_AGE", "AGE_x_SEX_AT_BIRTH"]
EFFECT_KEY = ["variant_no", "superpopulation"]


def design_by_group(folder):
    design = run_sql(folder, ANALYSIS_DESIGN_TABLE).to_pandas().assign(INTERCEPT=1.0)
    return design.set_index("IID").groupby("SUPERPOPULATION")


def fit_per_variant(
    folder, get_extra_terms=lambda group, chromosome, samples: samples[[]]
):
    variants, calls = load_filtered_calls(folder, "wgs")
    results = []
    for group, samples in design_by_group(folder):
        for chromosome, variant_nos in variants.groupby("chr").groups.items():
            terms = samples[TERMS].join(
                get_extra_terms(group, chromosome, samples), how="inner"
            )
            terms = terms[terms.index.isin(calls.columns)]
            design = terms.to_numpy(float)
            is_case = samples.INFLUENZA[terms.index].to_numpy() == 1
            group_calls = calls.loc[variant_nos, terms.index].to_numpy()
            for variant_no, row in zip(variant_nos, group_calls, strict=True):
                is_called = ~np.isnan(row)
                x, y = row[is_called], is_case[is_called]
                if (
                    0 < y.sum() < len(y)
                    and min(x.sum(), (2 - x).sum()) / (2 * len(x)) >= 0.005
                ):
                    fit = fit_logistic(np.column_stack([design[is_called], x]), y)
                    beta, se = (fit[0][-1], fit[1][-1]) if fit else (np.nan, np.nan)
                    results.append(
                        (
                            variant_no,
                            group,
                            len(y),
                            y.sum(),
                            beta,
                            se,
                            normal_p(beta / se),
                        )
                    )
    return pd.DataFrame(
        results, columns=[*EFFECT_KEY, "n_samples", "n_cases", "beta", "se", "p"]
    )


def normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def assert_close(actual, expected: pd.DataFrame, sort_keys: list[str]) -> None:
    actual, expected = (
        table[expected.columns].sort_values(sort_keys, ignore_index=True)
        for table in (actual.toPandas(), expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-6, atol=1e-12
    )


@pytest.fixture(scope="module")
def expected_effects(folder):
    return fit_per_variant(folder)


def test_null_models_match_individual_level_fit(spark, folder):
    expected = []
    for group, samples in design_by_group(folder):
        is_case = samples.INFLUENZA.to_numpy() == 1
        if 0 < is_case.sum() < len(samples):
            fit = fit_logistic(samples[TERMS].to_numpy(float), is_case) or np.full(
                (2, 5), np.nan
            )
            for term, beta, se in zip(TERMS, *fit, strict=True):
                expected.append((group, term, len(samples), is_case.sum(), beta, se))
    actual = association.covariate_null_model(spark, folder)
    assert_close(
        actual, pd.DataFrame(expected, columns=actual.columns), actual.columns[:2]
    )


def test_effects_match_per_variant_fits_and_are_null_only_under_separation(
    spark, folder, expected_effects
):
    assert expected_effects.beta.isna().any() and expected_effects.beta.notna().any()
    assert_close(
        association.logistic_association(spark, folder), expected_effects, EFFECT_KEY
    )


def test_meta_analysis_uses_inverse_variance_weights(spark, folder, expected_effects):
    expected = []
    valid_effects = expected_effects.dropna().query("superpopulation != 'MID'")
    for variant_no, groups in valid_effects.groupby("variant_no"):
        weights = groups.se**-2
        beta = np.average(groups.beta, weights=weights)
        se = weights.sum() ** -0.5
        q = (weights * (groups.beta - beta) ** 2).sum() if len(groups) > 1 else np.nan
        counts = len(groups), groups.n_samples.sum()
        expected.append((variant_no, *counts, beta, se, normal_p(beta / se), q))
    actual = association.meta_analysis(spark, folder)
    assert_close(actual, pd.DataFrame(expected, columns=actual.columns), ["variant_no"])


def fit_per_variant_adjusted(folder, study):
    pca_results = analysis.compute_group_components(study).toPandas()
    components = dict(list(pca_results.groupby(["group", "left_out_chr"])))

    def get_pc_scores(group, chromosome, samples):
        pcs = components.get((group, chromosome))
        return (
            samples[[]][:0]
            if pcs is None
            else pd.DataFrame(pcs.scores.tolist(), pcs.iid)
        )

    return fit_per_variant(folder, get_pc_scores)


def test_effects_are_adjusted_for_leave_one_chromosome_out_pcs(
    study, awkward_folder, tmp_path
):
    study = replace(study, analysis=AnalysisSettings(n_components=2))
    actual = analysis.write_group_effects(
        study, str(tmp_path / "effects"), use_components=True
    )
    assert_close(actual, fit_per_variant_adjusted(awkward_folder, study), EFFECT_KEY)
    assert list(tmp_path.glob("effects/group=EUR/shard=22/*.parquet"))


def test_twenty_pc_model_is_null_only_under_separation_and_reports_dropped_samples(
    spark, given_folder
):
    study = build_standard_study(spark, given_folder)
    actual = association.pc_adjusted_association(spark, given_folder)
    assert_close(actual, fit_per_variant_adjusted(given_folder, study), EFFECT_KEY)
    status_df = actual.selectExpr("status", "beta IS NULL").distinct()
    assert collect_sorted_rows(status_df) == [("fitted", False), ("no_maximum", True)]
    dropped_sql = f"""SELECT SUPERPOPULATION AS superpopulation,
                         count(*) FILTER (IID NOT IN (SELECT iid FROM array_samples))
                         AS n_without_components
                  FROM ({ANALYSIS_DESIGN_TABLE}) SEMI JOIN wgs_samples USING (iid) GROUP BY ALL"""
    expected = run_sql(given_folder, dropped_sql).to_pylist()
    assert all(
        row.asDict() in expected
        for row in actual.select(*expected[0]).distinct().collect()
    )


def test_lead_phenome_scan_matches_sql_with_small_tiles(spark, folder, monkeypatch):
    monkeypatch.setattr(phenome, "TILE_SAMPLES", 100)
    monkeypatch.setattr(phenome, "TILE_VARIANTS", 3)
    leads = association.association_clumps(spark, folder).where("is_lead").toArrow()
    with open_database(folder) as database:
        expected = (
            database.register("leads", leads)
            .sql(PHENOME_SCAN_OF_LEADS)
            .to_arrow_table()
        )
    assert expected.num_rows > 0
    assert_same_table(association.lead_phenome_scan(spark, folder), expected)


def test_genomic_inflation_uses_median_chi2(spark, folder):
    sumstats = run_sql(folder, TREND_ASSOCIATION).to_pandas()
    report = association.genomic_inflation(spark, folder).collect()
    assert {row.phenotype: row.n_tests for row in report} == dict(
        sumstats.phenotype.value_counts()
    )
    for row in report:
        chi2 = sumstats.chi2[sumstats.phenotype == row.phenotype]
        assert (chi2 < row.median_chi2 * (1 - 1e-6)).mean() <= 0.51
        assert (chi2 > row.median_chi2 * (1 + 1e-6)).mean() <= 0.51
        assert row.inflation == pytest.approx(row.median_chi2 / 0.454936)


@pytest.mark.parametrize(
    "rule", [loci.ClumpRule(), loci.ClumpRule(0.3, 0.6, 60_000, 0.1)]
)
def test_clumps_match_greedy_reference(spark, folder, many_partitions, rule):
    variants, calls = load_filtered_calls(folder, "wgs")
    sumstats = (
        run_sql(folder, TREND_ASSOCIATION).to_pandas().join(variants, "variant_no")
    )
    sumstats = sumstats[sumstats.p <= rule.member_p].assign(
        order=lambda df: -df.chi2.round(6)
    )
    expected = []
    for (phenotype, _), hits in sumstats.groupby(["phenotype", "chr"]):
        leads = {}
        for lead in (
            hits[hits.p <= rule.lead_p]
            .sort_values(["order", "variant_no"])
            .itertuples()
        ):
            if lead.variant_no in leads:
                continue
            for neighbor in hits.variant_no[(hits.pos - lead.pos).abs() <= rule.window]:
                if (
                    squared_correlation(*calls.loc[[lead.variant_no, neighbor]].values)
                    >= rule.min_r2
                ):
                    leads.setdefault(neighbor, lead.variant_no)
        expected += [
            (phenotype, v, leads.get(v), leads.get(v) == v) for v in hits.variant_no
        ]

    clumps_df = analysis.clumps(build_standard_study(spark, folder), rule)
    actual = collect_sorted_rows(
        clumps_df.select("phenotype", "variant_no", "lead_variant_no", "is_lead")
    )
    assert any(lead is not None and not is_lead for *_, lead, is_lead in expected)
    assert actual == sort_rows(expected)


def test_credible_set_is_smallest_set_reaching_coverage(spark):
    schema = "variant_no long, lead_variant_no long, chi2 double"
    clumps_df = spark.createDataFrame(
        [(1, 1, 5000.0), (2, 1, 4996.0), (3, 1, 4980.0), (4, 4, 20.0), (5, None, 9.0)],
        schema,
    ).selectExpr(
        "*", "'A' AS phenotype", "'1' AS chr", "1 AS pos", "25D AS information"
    )
    result = loci.credible_sets(clumps_df).toPandas().sort_values("variant_no")
    odds = np.exp([0, -1, -5])
    np.testing.assert_allclose(result.posterior, [*odds / odds.sum(), 1])
    assert result.in_credible_set.tolist() == [True, True, False, True]


def test_locus_includes_all_variants_in_window_regardless_of_significance_or_ld(spark):
    schema = "variant_no long, phenotype string, chr string, pos long, chi2 double"
    rows = [(1, "A", "1", 100, 24.0), (2, "A", "1", 90, 20.0), (3, "A", "1", 110, 0.0)]
    rows += [
        (4, "A", "1", 111, 23.0),
        (5, "B", "1", 100, 23.0),
        (6, "A", "2", 100, 23.0),
    ]
    sumstats_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "25D AS information"
    )
    lead_df = sumstats_df.where("variant_no = 1").selectExpr(
        "*", "1L lead_variant_no", "true is_lead"
    )
    result_df = loci.credible_sets(
        loci.get_tests_near_leads(sumstats_df, lead_df, window=10)
    )
    odds = np.exp([0, -1, -6])
    expected = zip(
        [1, 2, 3], map(pytest.approx, odds / odds.sum()), [True, True, False]
    )
    assert collect_sorted_rows(
        result_df.select("variant_no", "posterior", "in_credible_set")
    ) == list(expected)


def test_fine_mapping_recovers_simulated_causal_variant(spark, awkward_folder):
    result = association.fine_mapping(spark, awkward_folder).toPandas()
    np.testing.assert_allclose(
        result.groupby(["phenotype", "lead_variant_no"]).posterior.sum(), 1
    )
    credible_variants = result[
        result.in_credible_set & (result.phenotype == "INFLUENZA")
    ]
    assert CAUSAL_VARIANT in credible_variants.variant_no.tolist()
