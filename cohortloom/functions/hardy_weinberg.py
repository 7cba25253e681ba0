"""Exact test of Hardy-Weinberg equilibrium, vectorised across variants.

Given the allele counts, the p-value is the total probability of all heterozygote counts no more
likely than the observed one (Wigginton, Cutler and Abecasis, 2005), with no mid-p correction.
"""

import math

import numpy as np

from cohortloom.functions.calls import CallCounts
from cohortloom.functions.tails import MIN_P_VALUE

_TOLERANCE = 1e-9
_TERMS_PER_BATCH = 1 << 17


class ExactTest:
    """Exact test for variants with up to ``n_samples`` calls. Create one per task and reuse it."""

    def __init__(self, n_samples: int) -> None:
        numbers = range(1, 2 * n_samples + 2)
        self._log_factorial = np.fromiter(
            map(math.lgamma, numbers), float, len(numbers)
        )

    def p_values(self, counts: CallCounts) -> np.ndarray:
        """Return two-sided p-values, floored at ``MIN_P_VALUE``; 1 for monomorphic variants."""
        return np.maximum(self._tail(*_marginal_counts(counts)), MIN_P_VALUE)

    def passes(self, counts: CallCounts, min_p: float) -> np.ndarray:
        """Return a mask of variants whose p-value is at least ``min_p``.

        Most variants pass on the probability of the observed count alone and skip the tail sum.
        """
        n, n_minor, n_het = _marginal_counts(counts)
        passing = (
            np.exp(self._log_scale(n, n_minor) + self._log_weight(n, n_minor, n_het))
            >= min_p
        )
        passing[~passing] = (
            self._tail(n[~passing], n_minor[~passing], n_het[~passing]) >= min_p
        )
        return passing

    def _tail(
        self, n: np.ndarray, n_minor: np.ndarray, n_het: np.ndarray
    ) -> np.ndarray:
        # Probabilities underflow a double for counts more than 20 sqrt(n) from the expected count.
        expected = n_minor * (2 * n - n_minor) // np.maximum(2 * n, 1)
        half_width = (20 * np.sqrt(n)).astype(np.int64) + 4
        min_het = np.maximum(expected - half_width, 0) // 2 * 2 + n_minor % 2
        n_terms = (np.minimum(expected + half_width, n_minor) - min_het) // 2 + 1
        log_scale = self._log_scale(n, n_minor)
        log_cutoff = self._log_weight(n, n_minor, n_het) + math.log1p(_TOLERANCE)

        p = np.empty(len(n))
        batch_size = max(_TERMS_PER_BATCH // n_terms.max(initial=1), 1)
        for offset in range(0, len(n), batch_size):
            sizes = n_terms[offset : offset + batch_size]
            starts = np.cumsum(sizes) - sizes
            variant_idx = np.repeat(np.arange(offset, offset + len(sizes)), sizes)
            candidates = min_het[variant_idx] + 2 * (
                np.arange(len(variant_idx)) - starts[variant_idx - offset]
            )
            log_weights = self._log_weight(
                n[variant_idx], n_minor[variant_idx], candidates
            )
            terms = np.exp(log_weights + log_scale[variant_idx])
            tails = np.add.reduceat(
                terms * (log_weights <= log_cutoff[variant_idx]), starts
            )
            p[offset : offset + batch_size] = tails / np.add.reduceat(terms, starts)
        return p

    def _log_weight(
        self, n: np.ndarray, n_minor: np.ndarray, n_het: np.ndarray
    ) -> np.ndarray:
        """Return the part of the log probability that depends on the heterozygote count."""
        n_hom_minor = (n_minor - n_het) >> 1
        log_fact = self._log_factorial
        hom_term = log_fact[n_hom_minor] + log_fact[n - n_het - n_hom_minor]
        return n_het * math.log(2) - log_fact[n_het] - hom_term

    def _log_scale(self, n: np.ndarray, n_minor: np.ndarray) -> np.ndarray:
        log_fact = self._log_factorial
        return (
            log_fact[n]
            + log_fact[n_minor]
            + log_fact[2 * n - n_minor]
            - log_fact[2 * n]
        )


def _marginal_counts(counts: CallCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the called sample, minor allele and heterozygote counts."""
    return counts.n_called, counts.n1 + 2 * np.minimum(counts.n0, counts.n2), counts.n1
