"""Tests for executor-side helpers against exact arithmetic and naive reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.functions import logistic
from cohortloom.functions.calls import (
    BED,
    CallCounts,
    decode_call_matrix,
    count_calls,
    count_packed,
)
from cohortloom.functions.hardy_weinberg import ExactTest
from cohortloom.functions.logistic import FitStatus, VariantModel, fit_model
from tests.brute_force import fit_logistic, fit_logistic_high_precision
from tests.made_up import NO_CALL, bed_record


def counts(*genotype_counts) -> CallCounts:
    return CallCounts(*np.array(genotype_counts).T, np.zeros(len(genotype_counts), int))


def exact_hwe_p_value(n0: int, n1: int, n2: int) -> Fraction:
    n_samples = n0 + n1 + n2
    n_minor_alleles = n1 + 2 * min(n0, n2)
    weights = {
        n_hets: 2**n_hets
        * math.comb(n_samples, n_hets)
        * math.comb(n_samples - n_hets, (n_minor_alleles - n_hets) // 2)
        for n_hets in range(n_minor_alleles % 2, n_minor_alleles + 1, 2)
    }
    return Fraction(
        sum(w for w in weights.values() if w <= weights[n1]), sum(weights.values())
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(0, 3))
def test_packing_matches_reference_and_ignores_padding_bits(calls, padding):
    assert BED.pack(np.array([calls], np.uint8)).tobytes() == bed_record(calls)
    column = pa.array([b"skipped", bed_record(calls, padding)])[1:]
    assert decode_call_matrix(column, len(calls)).tolist() == [calls]
    packed = np.frombuffer(bed_record(calls, padding), np.uint8)[None]
    assert np.array_equal(
        count_packed(packed, len(calls)), count_calls(np.array([calls]))
    )


@pytest.mark.parametrize(
    ("column", "complaint"),
    [
        (pa.array([b"\0", b"\0\0"]), "length does not fit"),
        (pa.array([[0, 1, 2], [0]], pa.list_(pa.int8())), "call count differs"),
        (pa.array([[0, 3, None]], pa.list_(pa.int8())), "not 0, 1, 2 or null"),
        (pa.array([[0, -1, None]], pa.list_(pa.int8())), "not 0, 1, 2 or null"),
    ],
)
def test_rejects_records_with_invalid_length_or_call_values(column, complaint):
    with pytest.raises(ValueError, match=complaint):
        decode_call_matrix(column, 3)


def test_hwe_p_values_match_known_values():
    call_counts = counts(
        (14, 57, 50), (50, 0, 50), (25, 50, 25), (9, 0, 0), (2000, 0, 2000)
    )
    hwe_test = ExactTest(4000)
    np.testing.assert_allclose(
        hwe_test.p_values(call_counts), [0.84228, 1.114e-30, 1, 1, 1e-300], rtol=3e-4
    )
    assert hwe_test.passes(call_counts, 1e-30).tolist() == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert hwe_test.passes(call_counts, 1.2e-30).tolist() == [
        True,
        False,
        True,
        True,
        False,
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(*[st.integers(0, 300)] * 3), min_size=1, max_size=5))
def test_hwe_p_values_match_exact_fractions(genotype_counts):
    expected = [
        max(float(exact_hwe_p_value(*triple)), 1e-300) for triple in genotype_counts
    ]
    np.testing.assert_allclose(
        ExactTest(900).p_values(counts(*genotype_counts)), expected, rtol=1e-9
    )


def test_hwe_p_values_stay_accurate_when_low_probability_counts_are_skipped():
    genotype_counts = [(750, 1000, 750), (600, 1300, 600), (2450, 0, 50)]
    expected = [float(exact_hwe_p_value(*triple)) for triple in genotype_counts]
    np.testing.assert_allclose(
        ExactTest(2500).p_values(counts(*genotype_counts)), expected, rtol=1e-8
    )


def test_fit_recovers_log_odds_ratio_of_2x2_table():
    design = np.array([[1, 0], [1, 0], [1, 1], [1, 1]], float)
    fit = fit_model(
        design, np.array([False, True, False, True]), np.array([40, 10, 20, 30])
    )
    assert fit.beta[1] == pytest.approx(math.log(6))
    assert fit.se[1] == pytest.approx(math.sqrt(1 / 40 + 1 / 10 + 1 / 20 + 1 / 30))


@pytest.mark.parametrize(
    ("values", "outcomes"),
    [
        pytest.param([1, 2, 3, 4], [0, 0, 1, 1], id="separated"),
        pytest.param([1, 2, 2, 3], [0, 0, 1, 1], id="separated but for a tie"),
        pytest.param([0, 0, 0, 1], [0, 1, 0, 0], id="one carrier"),
        pytest.param([5, 5, 5, 5], [0, 1, 0, 1], id="constant"),
    ],
)
def test_separated_or_collinear_data_reports_no_maximum(values, outcomes):
    fit = fit_model(np.column_stack([np.ones(4), values]), np.array(outcomes) == 1)
    assert fit == (FitStatus.NO_MAXIMUM, None, None)


def test_iteration_limit_reports_non_convergence_not_separation(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 3)
    fit = fit_model(
        np.column_stack([np.ones(4), range(4)]), np.array([0, 1, 0, 1]) == 1
    )
    assert fit.status == FitStatus.NOT_CONVERGED


@pytest.mark.parametrize("absurd_age", [10**6, 2**31 - 1, -(2**31)])
@pytest.mark.parametrize("is_ill", [False, True])
def test_estimates_all_variant_effects_despite_age_outlier(absurd_age, is_ill):
    rng = np.random.default_rng(0)
    age = rng.integers(20, 90, 120).astype(float)
    sex = rng.integers(0, 2, 120)
    is_case = rng.random(120) < 0.35
    calls = rng.binomial(2, 0.3, (3, 120)).astype(np.uint8)
    age[0], is_case[0], calls[:, 0] = absurd_age, is_ill, [NO_CALL, 0, 2]
    design = np.column_stack([np.ones(120), age, sex, age * age, age * sex])
    for row, *effect, _ in zip(
        calls, *VariantModel(design, is_case).effects(calls), strict=True
    ):
        reference_fit = fit_logistic_high_precision(
            np.column_stack([design, row])[row != NO_CALL], is_case[row != NO_CALL]
        )
        np.testing.assert_allclose(
            effect, [values[-1] for values in reference_fit], rtol=1e-6
        )


@pytest.mark.parametrize("absurd_age", [-1, 130, 999])
@pytest.mark.parametrize("n", [14, 25, 60, 300])
def test_batched_fits_match_individual_fits_and_exact_separation_check(n, absurd_age):
    rng = np.random.default_rng(n + absurd_age)
    age = rng.integers(20, 90, n).astype(float)
    sex = rng.integers(0, 2, n)
    is_case = rng.random(n) < 0.35
    age[0], is_case[0] = absurd_age, True
    design = np.column_stack([np.ones(n), age, sex, age * age, age * sex])
    calls = rng.binomial(
        2, rng.choice([0.02, 0.1, 0.5, 0.95], (120, 1)), (120, n)
    ).astype(np.uint8)
    calls[0] = sex
    calls[rng.random(calls.shape) < 0.05] = NO_CALL

    for row, *effect, status in zip(
        calls, *VariantModel(design, is_case).effects(calls)
    ):
        predictors = np.column_stack([design, row])[row != NO_CALL]
        outcomes = is_case[row != NO_CALL]
        reference_fit = fit_logistic(predictors, outcomes)
        assert (status == FitStatus.NO_MAXIMUM) == (reference_fit is None)
        assert (status == FitStatus.FITTED) == np.isfinite(effect).all()
        if status == FitStatus.FITTED:
            # The reference fit needs higher precision when the likelihood is this flat at its maximum.
            reference_fit = (
                fit_logistic_high_precision(predictors, outcomes)
                if reference_fit[1][-1] > 1e3
                else reference_fit
            )
            np.testing.assert_allclose(
                effect, [values[-1] for values in reference_fit], rtol=1e-5
            )
        elif status == FitStatus.NOT_CONVERGED:
            # Allow non-convergence only if the MLE depends on a probability that underflows float64.
            assert (
                reference_fit[1][-1] > 1e7
                and np.exp(-predictors[0] @ reference_fit[0]) == 0
            )


def test_model_with_many_covariates_inverts_about_one_matrix_per_variant(monkeypatch):
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(250), rng.standard_normal((250, 24))])
    is_case = rng.random(250) < 0.3
    calls = rng.binomial(2, 0.2, (60, 250)).astype(np.uint8)
    calls[rng.random(calls.shape) < 0.02] = NO_CALL
    model = VariantModel(design, is_case)
    original_inv = np.linalg.inv
    inversion_counts = []
    with monkeypatch.context() as patch:
        patch.setattr(
            np.linalg,
            "inv",
            lambda matrices: inversion_counts.append(len(matrices))
            or original_inv(matrices),
        )
        effects = model.effects(calls)
    assert sum(inversion_counts) < 1.5 * len(calls)
    for row, *effect, _ in zip(calls, *effects, strict=True):
        reference_fit = fit_logistic(
            np.column_stack([design, row])[row != NO_CALL], is_case[row != NO_CALL]
        )
        np.testing.assert_allclose(
            effect, [values[-1] for values in reference_fit], rtol=1e-6
        )
