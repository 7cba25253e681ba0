"""Brute-force reference implementations of the numeric jobs, for small data on one machine."""

from decimal import Decimal, localcontext

import numpy as np
import pandas as pd

from cohortloom.queries.genotypes_sql import KEPT_SAMPLE_SHEETS
from cohortloom.queries.publishing_sql import ARRAY_QC, WGS_QC
from tests.comparing import run_sql


def load_filtered_calls(folder: str, dataset: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the QC-filtered variants and their call matrix (variant_no by iid, NaN if missing)."""
    variants = run_sql(folder, {"array": ARRAY_QC, "wgs": WGS_QC}[dataset]).to_pandas()
    variants = variants.set_index("variant_no")
    samples = run_sql(folder, KEPT_SAMPLE_SHEETS).to_pandas()
    sample_ids = samples[samples.dataset == dataset].sort_values("new_idx").iid
    calls = (
        np.array([np.frombuffer(text.encode(), np.uint8) for text in variants.calls])
        - 48.0
    )
    return variants, pd.DataFrame(
        np.where(calls < 0, np.nan, calls), variants.index, sample_ids
    )


def squared_correlation(x: np.ndarray, y: np.ndarray) -> float:
    observed = ~np.isnan(x + y)
    if len(set(x[observed])) < 2 or len(set(y[observed])) < 2:
        return 0.0
    return np.corrcoef(x[observed], y[observed])[0, 1] ** 2


def relationship_matrix(calls: np.ndarray) -> np.ndarray:
    allele_freq = np.nansum(calls, axis=1) / np.maximum(
        2 * (~np.isnan(calls)).sum(axis=1), 1
    )
    is_polymorphic = (allele_freq > 0) & (allele_freq < 1)
    f = allele_freq[is_polymorphic, None]
    standardized = np.nan_to_num(
        (calls[is_polymorphic] - 2 * f) / np.sqrt(2 * f * (1 - f))
    )
    return standardized.T @ standardized / max(len(standardized), 1)


def area_under_curve(scores: pd.Series, outcomes: pd.Series) -> float:
    n_cases = (outcomes == 1).sum()
    n_controls = (outcomes == 0).sum()
    return (
        (scores.rank()[outcomes == 1].sum() - n_cases * (n_cases + 1) / 2)
        / n_cases
        / n_controls
    )


def fit_logistic(
    design: np.ndarray, is_case: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return logistic regression coefficients and standard errors, or None without a unique MLE."""
    col_norms = np.linalg.norm(design, axis=0)
    if (
        not col_norms.all()
        or np.linalg.matrix_rank(design / col_norms) < design.shape[1]
    ):
        return None
    q, r = np.linalg.qr(design)
    signed = q * np.where(is_case, 1, -1)[:, None]
    if _is_separable(signed / np.linalg.norm(signed, axis=1, keepdims=True)):
        return None

    def loss(beta: np.ndarray) -> float:
        return np.logaddexp(0, -signed @ beta).sum()

    beta = np.zeros(design.shape[1])
    for _ in range(200):
        residual = np.exp(-np.logaddexp(0, signed @ beta))
        covariance = np.linalg.inv(signed.T * (residual * (1 - residual)) @ signed)
        step = covariance @ signed.T @ residual
        while loss(beta + step) > loss(beta) + 1e-9:
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    r_inv = np.linalg.inv(r)
    return r_inv @ beta, np.sqrt(np.diag(r_inv @ covariance @ r_inv.T))


def fit_logistic_high_precision(
    design: np.ndarray, is_case: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the same model as ``fit_logistic`` with 150-digit precision. The MLE must exist."""
    with localcontext(prec=150, Emax=10**17, Emin=-(10**17)):
        signed = np.vectorize(Decimal)(design * np.where(is_case, 1.0, -1.0)[:, None])

        def odds_against(beta: np.ndarray) -> np.ndarray:
            return np.exp(-np.clip(signed @ beta, Decimal(-(10**12)), Decimal(10**4)))

        beta = np.full(design.shape[1], Decimal(0))
        for _ in range(2000):
            odds = odds_against(beta)
            covariance = _invert_matrix(signed.T * (odds / (1 + odds) ** 2) @ signed)
            step = covariance @ (signed.T @ (odds / (1 + odds)))
            if (np.abs(signed @ step) < (1 + np.abs(signed @ beta)) / 10**12).all():
                return beta.astype(float), np.sqrt(covariance.diagonal().astype(float))
            while np.prod(1 + odds_against(beta + step)) > np.prod(1 + odds):
                step /= 2
            beta += step
    raise ArithmeticError("no convergence")


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    augmented = np.hstack([matrix, np.eye(len(matrix), dtype=object)])
    for i in range(len(augmented)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, len(augmented) :]


def _is_separable(signed: np.ndarray) -> bool:
    """Check for complete or quasi-complete separation of the outcomes.

    The classes overlap if and only if the signed rows sum to zero under some weights that are all
    at least 1. The weights are found by non-negative least squares (Lawson and Hanson).
    """
    target = -signed.sum(axis=0)
    weights = np.zeros(len(signed))
    for _ in range(200):
        residual = target - weights @ signed
        neg_gradient = np.where(weights > 0, 0, signed @ residual)
        if np.linalg.norm(residual) < 1e-6 or neg_gradient.max() < 1e-10:
            break
        passive_set = weights > 0
        passive_set[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(signed))
            candidate[passive_set] = np.linalg.lstsq(signed[passive_set].T, target)[0]
            infeasible = np.flatnonzero(candidate < 0)
            if not len(infeasible):
                break
            step_sizes = weights[infeasible] / (weights - candidate)[infeasible]
            weights += step_sizes.min() * (candidate - weights)
            passive_set[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    return bool(np.linalg.norm(residual) >= 1e-6)
