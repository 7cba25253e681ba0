"""Ancestry classification and polygenic risk scoring from genotypes.

To avoid label leakage, a sample's own label is never used in its prediction. Terms are quantised to
binary fractions, so sums are exact and results are deterministic regardless of partitioning.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Columns
from cohortloom.functions.calls import MISSING, count_calls
from cohortloom.functions.expressions import named
from cohortloom.operators.association import score_terms
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.samples import Samples

N_FOLDS = 10

# Pseudocount that shrinks each label's allele frequency towards the overall frequency.
_PRIOR_ALLELE_COUNT = 10
# Prior: about 1 in 1,000 variants has a nonzero effect, with this variance for its log odds ratio.
_PRIOR_LOG_ODDS = np.log(1e-3)
_EFFECT_VARIANCE = 0.25


def get_consensus_labels(sample_sheet: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Return (iid, given_label) per sample. The label is null unless its trimmed ancestry labels agree."""
    label = "trim(superpopulation)"
    labels = ancestry.groupBy(*named(iid="person_id")).agg(
        *named(given_label=f"IF(min({label}) = max({label}), min({label}), NULL)")
    )
    return sample_sheet.select("iid").join(labels, "iid", "left")


def classify_ancestry(genotypes: Genotypes) -> DataFrame:
    """Predict each sample's maximum-likelihood ancestry from allele frequencies per ``given_label``.

    A variant's frequencies depend only on its own row, so training and prediction share one scan.
    Each sample's call is first removed from its label's frequency, giving exact leave-one-out results.
    """

    def score_labels(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        encoded = samples.column("given_label").dictionary_encode()
        labels = encoded.dictionary
        has_label = encoded.indices.fill_null(-1).to_numpy()[:, None] == np.arange(
            len(labels)
        )
        log_likelihoods = sum(
            (_compute_log_likelihoods(block.calls, has_label) for block in blocks),
            0.0 * has_label,
        )
        n_others = has_label.sum(axis=0) - has_label
        rows, candidates = np.nonzero(n_others)
        yield {
            "iid": samples["iid"][rows],
            "label": labels.take(candidates),
            "n_others": n_others[rows, candidates],
            "fit": log_likelihoods[rows, candidates],
        }

    predictions = (
        genotypes.in_long_tasks()
        .scan(score_labels, "iid bigint, label string, n_others bigint, fit double")
        .groupBy("iid", "label", "n_others")
        .agg(*named(fit="sum(fit)"))
        .groupBy("iid")
        .agg(*named(predicted_label="max(struct(fit, n_others, label)).label"))
    )
    return genotypes.axis.selected.select("iid", "given_label").join(
        predictions, "iid", "left"
    )


def _compute_log_likelihoods(calls: np.ndarray, has_label: np.ndarray) -> np.ndarray:
    """Return the leave-one-out log likelihood of each sample's calls under each label."""
    has_call = [(calls == call).astype(float) for call in range(3)]
    n0, n1, n2 = (indicator @ has_label.astype(float) for indicator in has_call)
    overall_counts = count_calls(calls)
    prior = (
        _PRIOR_ALLELE_COUNT
        * ((overall_counts.copies + 1) / (2 * overall_counts.n_called + 2))[:, None]
    )

    def compute_terms(call: int, n_removed: int) -> np.ndarray:
        alt_count = np.maximum(n1 + 2 * n2 - n_removed * call, 0) + prior
        ref_count = np.maximum(n1 + 2 * n0 - n_removed * (2 - call), 0) + (
            _PRIOR_ALLELE_COUNT - prior
        )
        total = alt_count + ref_count
        return _quantize(
            call * np.log(alt_count / total) + (2 - call) * np.log(ref_count / total),
            16,
        )

    stacked = sum(
        has_call[call].T @ np.hstack([compute_terms(call, 0), compute_terms(call, 1)])
        for call in range(3)
    )
    unadjusted, leave_one_out = np.hsplit(stacked, 2)
    return np.where(has_label, leave_one_out, unadjusted)


def with_folds(outcomes: DataFrame) -> DataFrame:
    """Add a cross-validation ``fold`` to (iid, outcome), based only on a hash of the ID."""
    return outcomes.selectExpr(
        "iid", "outcome", f"int(pmod(xxhash64(iid), {N_FOLDS})) AS fold"
    )


def fit_variant_weights(genotypes: Genotypes) -> DataFrame:
    """Compute each variant's ``mean_call`` and per-fold ``weights``, each trained on the other folds.

    A weight is the variant's posterior mean log odds ratio under a spike-and-slab prior, given its
    score test. Variants whose weights all round to zero are dropped.
    """

    def fit_weights(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        outcome = samples["outcome"].astype(float)[:, None]
        train_mask = (
            (samples["fold"][:, None] != np.arange(N_FOLDS)) & ~np.isnan(outcome)
        ) * 1.0
        for block in blocks:
            *_, score, variance = score_terms(
                block.calls, train_mask, train_mask * np.nan_to_num(outcome)
            )
            precision = variance + 1 / _EFFECT_VARIANCE
            log_bayes_factor = (
                score**2 / precision - np.log(precision * _EFFECT_VARIANCE)
            ) / 2
            inclusion_probability = 1 / (
                1 + np.exp(-log_bayes_factor - _PRIOR_LOG_ODDS)
            )
            weights = _quantize(inclusion_probability * score / precision, 10)
            nonzero_rows = np.flatnonzero(weights.any(axis=1))
            mean_call = _quantize(
                2 * count_calls(block.calls[nonzero_rows]).frequency, 12
            )
            yield block.emit(
                nonzero_rows, mean_call=mean_call, weights=list(weights[nonzero_rows])
            )

    variant_columns = ["variant_no", "chr", "pos", "variant_id", "allele1"]
    return genotypes.scan(
        fit_weights, "mean_call double, weights array<double>", variant_columns
    )


def compute_polygenic_scores(genotypes: Genotypes, weights: DataFrame) -> DataFrame:
    """Return (iid, outcome, score) using each sample's fold weights. Missing calls are mean-imputed."""
    variant_weights = broadcast_if_small(
        weights.select("variant_no", "mean_call", "weights")
    )
    weighted = Genotypes(
        genotypes.variants.join(variant_weights, "variant_no"), genotypes.axis
    )

    def score_block(block: Block, samples: Samples) -> Columns:
        centred = (block.calls - block.values("mean_call")[:, None]) * (
            block.calls != MISSING
        )
        fold_scores = centred.T @ block.variants[
            "weights"
        ].flatten().to_numpy().reshape(-1, N_FOLDS)
        return {"score": fold_scores[np.arange(len(samples)), samples["fold"]]}

    scores = weighted.per_sample(
        score_block, using=["mean_call", "weights"], score="double"
    )
    return genotypes.axis.selected.select("iid", "outcome").join(scores, "iid")


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2**bits) / 2**bits
