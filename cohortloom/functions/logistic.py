"""Unpenalised logistic regression by Newton's method, for one model or a batch of variants.

A model has no unique finite maximum likelihood estimate (MLE) if its terms are collinear or its
outcomes are separable. Each condition is checked separately, on normalised rows so that a single
outlier cannot dominate. If the MLE exists but the likelihood is too flat to locate it, the fit is
reported as not converged.
"""

from collections.abc import Callable
from enum import IntEnum
from functools import cached_property
from typing import NamedTuple

import numpy as np

from cohortloom.functions.calls import MISSING

_MAX_STEPS = 1000
_MAX_BATCH_ITERATIONS = 40
_MAX_LBFGS_ITERATIONS = 24
_LBFGS_HISTORY_SIZE = 4
_MAX_BATCH_VARIANCE = 1e12
_CELLS_PER_BATCH = 1 << 16
_PRODUCTS_PER_BATCH = 1 << 23
_MAX_MARGIN = 700


class FitStatus(IntEnum):
    FITTED = 0
    NO_MAXIMUM = 1
    NOT_CONVERGED = 2

    @property
    def label(self) -> str:
        return self.name.lower()


class FitResult(NamedTuple):
    """Fit status and, on success, coefficients ``beta`` with covariance ``root @ root.T``."""

    status: FitStatus
    beta: np.ndarray | None = None
    root: np.ndarray | None = None

    @property
    def se(self) -> np.ndarray | None:
        return None if self.root is None else np.linalg.norm(self.root, axis=1)


def fit_model(
    design: np.ndarray, is_case: np.ndarray, counts: np.ndarray | int = 1
) -> FitResult:
    """Fit one model whose design includes an intercept, using ``counts`` as frequency weights."""
    signed = design * np.where(is_case, 1.0, -1.0)[:, None]
    if not _has_finite_mle(signed):
        return FitResult(FitStatus.NO_MAXIMUM)
    # Sort rows by descending norm to keep the QR decomposition accurate when scales vary widely.
    order = np.argsort(-_row_lengths(signed))
    signed = signed[order]
    counts = np.broadcast_to(counts, len(order))[order]
    beta = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        margin = signed @ beta
        residual, weight, loss = _logistic_loss_terms(margin)
        residual[margin >= _MAX_MARGIN] = 0
        r_factor = np.linalg.qr(signed * np.sqrt(counts * weight)[:, None], mode="r")
        if np.abs(r_factor.diagonal()).min() < 1e-140:
            break
        cov_root = np.linalg.inv(r_factor)
        step = cov_root @ (cov_root.T @ (signed.T @ (counts * residual)))
        margin_delta = signed @ step
        roundoff = 1e-14 * np.abs(signed) @ np.abs(beta)
        if (np.abs(margin_delta) < 1e-8 * (1 + np.abs(margin)) + roundoff).all():
            return FitResult(FitStatus.FITTED, beta + step, cov_root)
        max_loss = np.sum(counts * loss) * (1 + 1e-10)
        while (
            np.sum(counts * _logistic_loss_terms(margin + margin_delta)[2]) > max_loss
        ):
            step, margin_delta = step / 2, margin_delta / 2
        beta = beta + step
    return FitResult(FitStatus.NOT_CONVERGED)


def _scale_by_median(design: np.ndarray) -> np.ndarray:
    """Divide each column by the median magnitude of its non-zero values."""
    magnitudes = np.sort(np.abs(design), axis=0)
    median_idx = len(magnitudes) - 1 - np.count_nonzero(magnitudes, axis=0) // 2
    medians = magnitudes[median_idx, np.arange(design.shape[1])]
    return design / np.where(medians > 0, medians, 1)


def _row_lengths(design: np.ndarray) -> np.ndarray:
    return np.linalg.norm(_scale_by_median(design), axis=1)


def _has_finite_mle(signed: np.ndarray) -> bool:
    if len(signed) <= signed.shape[1]:
        return False
    unit_rows = _scale_by_median(signed) / _row_lengths(signed)[:, None]
    u, s, _ = np.linalg.svd(unit_rows, full_matrices=False)
    return s[-1] > 1e-11 * s[0] and _has_no_separation(
        u / np.linalg.norm(u, axis=1)[:, None]
    )


def _has_no_separation(rows: np.ndarray) -> bool:
    """Check that no hyperplane separates the outcomes by having all signed rows on one side.

    This holds if and only if the negated sum of the rows lies in their convex cone. The nearest
    point in the cone is found by active-set non-negative least squares: each iteration adds the
    row with the largest gradient and drops any row whose weight falls to zero.
    """
    target = -rows.sum(axis=0)
    active = np.empty(0, int)
    weights = np.empty(0)
    for _ in range(_MAX_STEPS):
        residual = target - weights @ rows[active]
        distance = np.linalg.norm(residual)
        gradient = rows @ residual
        gradient[active] = 0
        if distance < 1e-6 or gradient.max() < 1e-10 * distance:
            break
        active = np.append(active, gradient.argmax())
        weights = np.append(weights, 0)
        while ((solution := np.linalg.lstsq(rows[active].T, target)[0]) < 0).any():
            step_limits = np.where(solution < 0, weights, 1) / np.where(
                solution < 0, weights - solution, 1
            )
            keep = np.arange(len(active)) != step_limits.argmin()
            active = active[keep]
            weights = (weights + step_limits.min() * (solution - weights))[keep]
        weights = solution
    return bool(distance < 1e-6)


class VariantModel:
    """Logistic model of a design matrix plus one variant, fitted on samples with non-missing calls.

    Variants are fitted in batches. L-BFGS starts from the baseline (design-only) fit and provides a
    warm start for Newton's method. Iteration stops for a variant when it converges, usually in one
    step, or when its step direction separates the outcomes. The few remaining variants fall back to
    individual ``fit_model`` calls.
    """

    def __init__(self, design: np.ndarray, is_case: np.ndarray) -> None:
        self._design, self._is_case = design, is_case
        self._sign = np.where(is_case, 1.0, -1.0)
        self._baseline = fit_model(design, is_case)
        if self._baseline.status == FitStatus.FITTED:
            # Whiten the design so the baseline information is the identity, regardless of units.
            self._basis = design @ self._baseline.root * self._sign[:, None]
            self._margin = design @ self._baseline.beta * self._sign
            self._row_lengths = _row_lengths(design)

    def effects(self, calls: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each variant's coefficient, standard error and ``FitStatus``.

        The coefficient and standard error are NaN for variants that could not be fitted.
        """
        beta, se = np.full((2, len(calls)), np.nan)
        status = np.full(len(calls), FitStatus.NO_MAXIMUM)
        # If the baseline has no MLE, subsetting samples or adding a variant cannot produce one.
        if self._baseline.status != FitStatus.NO_MAXIMUM:
            status[self._calls_overlap(calls)] = FitStatus.NOT_CONVERGED
        if self._baseline.status == FitStatus.FITTED:
            pending = np.flatnonzero(status == FitStatus.NOT_CONVERGED)
            batch_size = max(_CELLS_PER_BATCH // calls.shape[1], 16)
            for rows in (
                pending[i : i + batch_size] for i in range(0, len(pending), batch_size)
            ):
                beta[rows], se[rows], status[rows] = self._fit_together(calls[rows])
        for row in np.flatnonzero(status == FitStatus.NOT_CONVERGED):
            beta[row], se[row], status[row] = self._fit_alone(calls[row])
        return beta, se, status

    def _calls_overlap(self, calls: np.ndarray) -> np.ndarray:
        """Return a mask that is False where the calls alone separate cases from controls."""
        cases = calls[:, self._is_case]
        controls = calls[:, ~self._is_case]
        case_max, control_max = (
            (group % MISSING).max(axis=1) for group in (cases, controls)
        )
        return (case_max > controls.min(axis=1)) & (control_max > cases.min(axis=1))

    def _fit_alone(self, calls: np.ndarray) -> tuple[float, float, FitStatus]:
        """Fit a single variant.

        Centring on the most common call keeps round-off in those rows out of the effect estimate.
        """
        called = calls != MISSING
        dosage = calls[called].astype(float) - np.bincount(calls[called]).argmax()
        fit = fit_model(
            np.column_stack([self._design[called], dosage]), self._is_case[called]
        )
        if fit.status != FitStatus.FITTED:
            return np.nan, np.nan, fit.status
        return fit.beta[-1], fit.se[-1], fit.status

    def _fit_together(
        self, calls: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        called = (calls != MISSING).astype(float)
        dosage = calls * called
        dosage -= called * (dosage.sum(axis=1) / called.sum(axis=1))[:, None]
        scale = np.linalg.norm(dosage, axis=1)
        dosage *= self._sign / scale[:, None]

        beta, variance = np.full((2, len(calls)), np.nan)
        status = np.full(len(calls), FitStatus.NOT_CONVERGED)
        rows = np.arange(len(calls))
        theta = self._approach(dosage, called)
        step, best_loss = np.zeros_like(theta), np.full(len(calls), np.inf)
        for _ in range(_MAX_BATCH_ITERATIONS):
            residual, weight, losses = _logistic_loss_terms(
                self._margin + self._shift(theta, dosage)
            )
            loss = np.einsum("vs,vs->v", losses, called)
            gradient = self._project(residual * called, dosage)
            cov = np.linalg.inv(self._information(weight * called, dosage))
            newton_step = np.einsum("vij,vj->vi", cov, gradient)

            # Backtrack by half of the previous step where it increased the loss.
            improved = loss <= best_loss * (1 + 1e-10)
            step = np.where(improved[:, None], newton_step, step / 2)
            theta += np.where(improved[:, None], step, -step)
            best_loss = np.where(improved, loss, best_loss)

            decrement = np.einsum("vi,vi->v", gradient, newton_step)
            cov_trace = np.einsum("vii->v", cov)
            singular = improved & ~(np.abs(cov_trace) < _MAX_BATCH_VARIANCE)
            converged = (
                improved
                & ~singular
                & (decrement < 1e-15)
                & (np.abs(step).max(axis=1) < 1e-3)
            )
            separated = improved & ~converged & (decrement < 1e-6) & (cov_trace > 1e5)
            separated[separated] = self._separates(
                *(m[separated] for m in (step, dosage, called))
            )
            beta[rows[converged]] = theta[converged, -1]
            variance[rows[converged]] = cov[converged, -1, -1]
            status[rows[converged]], status[rows[separated]] = (
                FitStatus.FITTED,
                FitStatus.NO_MAXIMUM,
            )
            active = ~(singular | converged | separated)
            if not active.any():
                break
            if not active.all():
                rows, theta, step, best_loss = (
                    rows[active],
                    theta[active],
                    step[active],
                    best_loss[active],
                )
                dosage, called = dosage[active], called[active]
        return beta / scale, np.sqrt(variance) / scale, status

    def _approach(self, dosage: np.ndarray, called: np.ndarray) -> np.ndarray:
        """Compute a warm start for Newton's method without forming an information matrix.

        The dosage is residualised against the design and scaled so that the information matrix of
        the full model starts close to the identity.
        """
        weight = _logistic_loss_terms(self._margin)[1]
        projection = (weight * dosage) @ self._basis
        residual = dosage - projection @ self._basis.T
        scale = np.maximum(np.sqrt((residual * residual) @ weight), 1e-3)[:, None]
        start = np.zeros((len(dosage), self._basis.shape[1] + 1))
        theta = _maximise_lbfgs(self._gradient, start, residual / scale, called)
        theta[:, -1:] /= scale
        theta[:, :-1] -= projection * theta[:, -1:]
        return theta

    def _gradient(
        self, theta: np.ndarray, dosage: np.ndarray, called: np.ndarray
    ) -> np.ndarray:
        odds = self._shift(theta, dosage)
        odds += self._margin
        np.exp(odds.clip(-_MAX_MARGIN, _MAX_MARGIN, out=odds), out=odds)
        odds += 1
        return self._project(np.divide(called, odds, out=odds), dosage)

    def _shift(self, theta: np.ndarray, dosage: np.ndarray) -> np.ndarray:
        margin_delta = theta[:, :-1] @ self._basis.T
        margin_delta += theta[:, -1:] * dosage
        return margin_delta

    def _separates(
        self, step: np.ndarray, dosage: np.ndarray, called: np.ndarray
    ) -> np.ndarray:
        """Check whether a step increases the odds of some observed outcomes and decreases none."""
        margin_delta = self._shift(step, dosage) * called / self._row_lengths
        return margin_delta.min(axis=1) > -1e-8 * margin_delta.max(axis=1)

    def _project(self, values: np.ndarray, dosage: np.ndarray) -> np.ndarray:
        """Return per-variant dot products of ``values`` with each term, the dosage term last."""
        return np.column_stack(
            [values @ self._basis, np.einsum("vs,vs->v", values, dosage)]
        )

    def _products(self, samples: slice) -> np.ndarray:
        i, j = np.tril_indices(self._basis.shape[1])
        return self._basis[samples, i] * self._basis[samples, j]

    @cached_property
    def _first_products(self) -> np.ndarray:
        """Pairwise products of the terms, for as many leading samples as fit the memory budget."""
        return self._products(
            slice(2 * _PRODUCTS_PER_BATCH // self._basis.shape[1] ** 2)
        )

    @cached_property
    def _product_places(self) -> np.ndarray:
        """Pairwise product index per information matrix entry, except the last row and column."""
        n_shared = self._basis.shape[1]
        i, j = np.tril_indices(n_shared)
        product_idx = np.zeros((n_shared + 1, n_shared + 1), int)
        product_idx[i, j] = product_idx[j, i] = np.arange(len(i))
        return product_idx

    def _information(self, weight: np.ndarray, dosage: np.ndarray) -> np.ndarray:
        chunk_size = len(self._first_products)
        shared = weight[:, :chunk_size] @ self._first_products
        for chunk in (
            slice(i, i + chunk_size)
            for i in range(chunk_size, len(self._basis), chunk_size)
        ):
            shared += weight[:, chunk] @ self._products(chunk)
        information = np.take(shared, self._product_places, axis=1)
        information[:, -1] = information[:, :, -1] = self._project(
            weight * dosage, dosage
        )
        # Add a tiny ridge so a singular matrix can be inverted and detected by its large inverse.
        diagonal = np.einsum("vii->vi", information)
        diagonal += np.maximum(diagonal, 1) * (0.01 / _MAX_BATCH_VARIANCE)
        return information


def _maximise_lbfgs(
    gradient_fn: Callable, start: np.ndarray, *data: np.ndarray
) -> np.ndarray:
    """Maximise one concave function per row with L-BFGS, assuming near-identity curvature.

    Each ``data`` array also has one row per function. Rows that do not get close to a maximum keep
    their ``start`` value.
    """
    solution, theta, rows, history = start.copy(), start, np.arange(len(start)), []
    gradient = gradient_fn(theta, *data)
    for _ in range(_MAX_LBFGS_ITERATIONS):
        step = _quasi_newton_step(gradient, history)
        step_norm = np.sqrt(_row_dot_products(step, step))
        step /= np.maximum(step_norm / 2, 1)
        theta = theta + step
        near_optimum, active = step_norm[:, 0] < 1e-2, step_norm[:, 0] > 1e-8
        solution[rows[near_optimum]] = theta[near_optimum]
        if not active.any():
            break
        if active.mean() < 0.75:
            rows, theta, step, gradient = (
                m[active] for m in (rows, theta, step, gradient)
            )
            data, *history = (
                [m[active] for m in matrices] for matrices in (data, *history)
            )
        prev_gradient, gradient = gradient, gradient_fn(theta, *data)
        grad_delta = prev_gradient - gradient
        curvature = _row_dot_products(step, grad_delta)
        history.append(
            [step, grad_delta, 1 / np.where(curvature > 1e-24, curvature, np.inf)]
        )
        del history[:-_LBFGS_HISTORY_SIZE]
    return solution


def _quasi_newton_step(
    gradient: np.ndarray, history: list[list[np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion."""
    step, alphas = gradient.copy(), []
    for prev_step, grad_delta, rho in reversed(history):
        alphas.append(rho * _row_dot_products(prev_step, step))
        step -= alphas[-1] * grad_delta
    for prev_step, grad_delta, rho in history:
        step += (alphas.pop() - rho * _row_dot_products(grad_delta, step)) * prev_step
    return step


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right)[:, None]


def _logistic_loss_terms(
    margin: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the absolute residual, variance and log loss from the observed outcome's log odds."""
    odds_against = np.exp(-np.clip(margin, -_MAX_MARGIN, _MAX_MARGIN))
    p_observed = 1 / (1 + odds_against)
    residual = odds_against * p_observed
    return residual, residual * p_observed, np.maximum(np.log1p(odds_against), -margin)
