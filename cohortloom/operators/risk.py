"""Predict a first severe event from the health records before a cut-off date.

A person's score sums the log-odds weights of their concepts, age group and sex, estimated from
other persons; a logistic calibration curve converts it to a probability. Predictions are
out-of-fold: everything used to predict a fold, including the curve, is fitted without that fold.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.expressions import named
from cohortloom.functions.logistic import fit_model
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.session import checkpoint

FOLDS = range(5)

# Pseudo-count that smooths each feature's outcome rate towards the overall rate.
_PRIOR_PERSONS = 50
# Weights are fixed-point integers (thousandths), so their sums do not depend on summation order.
_WEIGHT_SCALE = 1000
_BINS_PER_UNIT = 20
_FEATURE_KEY = ["source", "concept_id"]


def select_persons_at_risk(
    eligible: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Select eligible persons with no severe event before ``cutoff``; ``outcome`` flags a later one."""
    onsets = (
        events.where("time IS NOT NULL")
        .groupBy("person_id")
        .agg(*named(onset="min(time)"))
    )
    return (
        eligible.join(onsets, "person_id", "left")
        .where(f"onset IS NULL OR onset >= TIMESTAMP_NTZ '{cutoff}'")
        .selectExpr(*eligible.columns, "int(onset IS NOT NULL) AS outcome")
    )


def predict_risk(at_risk: DataFrame, records: DataFrame, cutoff: date) -> DataFrame:
    """Return (person_id, outcome, risk) for the persons from ``select_persons_at_risk``."""
    fold = f"int(pmod(xxhash64(person_id), {len(FOLDS)})) AS fold"
    persons = checkpoint(at_risk.selectExpr("*", fold))
    features = checkpoint(
        _build_features(persons, records.where(f"time < TIMESTAMP_NTZ '{cutoff}'"))
    )
    # The asinh transform compresses the extreme scores of persons with very many concepts.
    fold_scores = ", ".join(
        f"asinh(sum(weights[{k}]) / {_WEIGHT_SCALE})" for k in FOLDS
    )
    scored = checkpoint(
        features.join(
            broadcast_if_small(_fit_feature_weights(features, persons)),
            [*_FEATURE_KEY, "fold"],
        )
        .groupBy("person_id", "fold", "outcome")
        .agg(*named(scores=f"array({fold_scores})"))
    )
    # Average the scores for the other folds to match the scale the calibration was fitted on.
    score = f"(aggregate(scores, 0D, (a, b) -> a + b) - scores[fold]) / {len(FOLDS) - 1} AS score"
    logits = ", ".join(
        f"{intercept}D + {slope}D * score"
        for intercept, slope in _fit_calibration_curves(scored)
    )
    risk = f"1 / (1 + exp(-array({logits})[fold])) AS risk"
    return scored.selectExpr("*", score).selectExpr("person_id", "outcome", risk)


def _build_features(persons: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct (person_id, fold, outcome, source, concept_id) rows.

    Age group and sex are encoded as pseudo-concepts.
    """
    person_columns = ["person_id", "fold", "outcome"]
    demographics = (
        "stack(2, 'age', coalesce(age DIV 10, -1), 'sex', bigint(sex_at_birth))"
    )
    concepts = (
        records.where("concept_id IS NOT NULL")
        .select("person_id", *_FEATURE_KEY)
        .distinct()
    )
    return (
        persons.select(*person_columns)
        .join(concepts, "person_id")
        .union(
            persons.selectExpr(
                *person_columns, f"{demographics} AS (source, concept_id)"
            )
        )
    )


def _fit_feature_weights(features: DataFrame, persons: DataFrame) -> DataFrame:
    """Fit weights per feature and ``fold``; ``weights[k]`` holds out both that fold and fold k."""

    def fold_counts_expr(condition: str) -> str:
        counts = ", ".join(f"count_if({condition} AND fold = {k})" for k in FOLDS)
        return f"struct(count_if({condition}) AS total, array({counts}) AS folds)"

    def weight_expr(k: int) -> str:
        n_pos, n_neg, total_pos, total_neg = (
            f"({column}.total - {column}.folds[fold] - IF(fold = {k}, 0, {column}.folds[{k}]))"
            for column in ("ill", "well", "everyone.ill", "everyone.well")
        )
        rate = f"(({total_pos} + 0.5D) / ({total_pos} + {total_neg} + 1))"
        lift = f"({n_pos} / {rate} + {_PRIOR_PERSONS}) / ({n_neg} / (1 - {rate}) + {_PRIOR_PERSONS})"
        return f"bigint({_WEIGHT_SCALE} * ln({lift}))"

    outcome_counts = named(
        ill=fold_counts_expr("outcome = 1"), well=fold_counts_expr("outcome = 0")
    )
    return (
        features.groupBy(*_FEATURE_KEY)
        .agg(*outcome_counts)
        .withColumn("everyone", persons.agg(F.struct(*outcome_counts)).scalar())
        .selectExpr("*", f"explode(sequence(0, {FOLDS[-1]})) AS fold")
        .selectExpr(
            *_FEATURE_KEY,
            "fold",
            f"array({', '.join(map(weight_expr, FOLDS))}) AS weights",
        )
    )


def _fit_calibration_curves(scored: DataFrame) -> list[np.ndarray]:
    """Fit each fold's logistic intercept and slope to a histogram of the other folds' scores."""
    histogram = (
        scored.selectExpr("fold", "outcome", "posexplode(scores) AS (target, score)")
        .where("fold != target")
        .groupBy("target", *named(bin=f"rint(score * {_BINS_PER_UNIT})"), "outcome")
        .count()
        .collect()
    )
    # A pseudo-count of 0.5 per outcome at scores -1 and 1 keeps the fit finite on any data.
    pseudo_counts = [
        (score * _BINS_PER_UNIT, outcome, 0.5)
        for score in (-1, 1)
        for outcome in (0, 1)
    ]
    coefficients = []
    for fold in FOLDS:
        bin_counts = sorted(tuple(row[1:]) for row in histogram if row.target == fold)
        bins, outcomes, counts = np.array(bin_counts + pseudo_counts).T
        design = np.column_stack([np.ones(len(bins)), bins / _BINS_PER_UNIT])
        coefficients.append(fit_model(design, outcomes == 1, counts).beta)
    return coefficients
