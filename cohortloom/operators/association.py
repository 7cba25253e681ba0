"""Variant-phenotype association tests, within and across ancestry groups.

Each test needs only the variant's own row and the sample axis, so the scans avoid a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.batches import Batches, Columns, map_groups
from cohortloom.functions.calls import MISSING, count_calls, count_true
from cohortloom.functions.expressions import named
from cohortloom.functions.logistic import FitStatus, VariantModel, fit_model
from cohortloom.functions.tails import two_sided_p, two_sided_p_column
from cohortloom.operators.components import NO_CHROMOSOME_LEFT_OUT
from cohortloom.operators.design import filter_pooled_groups
from cohortloom.operators.genotypes import Block, Genotypes, group_sorted_blocks
from cohortloom.operators.samples import Samples
from cohortloom.settings import AUTOSOMES, AnalysisSettings

_LOCUS_COLUMNS = ("variant_no", "chr", "pos")
_NEGLIGIBLE_CHI2 = 1e-12
_NULL_MEDIAN_CHI2 = 0.454936


def trend_tests(
    genotypes: Genotypes, phenotypes: Sequence[str], min_maf: float
) -> DataFrame:
    """Run the Cochran-Mantel-Haenszel trend test per variant and phenotype, stratified by group.

    Samples need a 1, 0 or null attribute per phenotype. Besides ``chi2`` and ``p``, the result has
    ``information``, the score variance, which measures the precision of the effect estimate.
    """

    def process_blocks(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        values = np.column_stack([samples[name].astype(float) for name in phenotypes])
        observed = (~np.isnan(values)).astype(float)
        is_case = np.nan_to_num(values)
        for block in blocks:
            totals = np.zeros((4, len(block.calls), len(phenotypes)))
            for members in samples.groups.values():
                totals += score_terms(
                    block.calls[:, members], observed[members], is_case[members]
                )
            n, allele_count, score, variance = totals
            maf = np.minimum(allele_count, 2 * n - allele_count) / np.maximum(2 * n, 1)
            tested = np.nonzero((variance > 0) & (maf >= min_maf))
            chi2 = score[tested] ** 2 / variance[tested]
            chi2[chi2 < _NEGLIGIBLE_CHI2] = 0
            yield block.emit(
                tested[0],
                phenotype=pa.array(phenotypes).take(tested[1]),
                n_samples=n[tested].astype(np.int64),
                chi2=chi2,
                p=two_sided_p(np.sqrt(chi2)),
                information=variance[tested],
            )

    schema = (
        "phenotype string, n_samples bigint, chi2 double, p double, information double"
    )
    return genotypes.scan(process_blocks, schema, _LOCUS_COLUMNS)


def score_terms(
    calls: np.ndarray, observed: np.ndarray, is_case: np.ndarray
) -> np.ndarray:
    """Return a group's sample count, allele count, score and variance per variant and phenotype."""
    called = (calls != MISSING).astype(float)
    dosage = calls * called
    n = called @ observed
    n_cases = called @ is_case
    allele_count = dosage @ observed
    safe_n = np.maximum(n, 2)
    score = (n * (dosage @ is_case) - allele_count * n_cases) / safe_n
    dosage_ss = (
        n * ((dosage * dosage) @ observed) - allele_count * allele_count
    ) / safe_n
    return np.stack(
        [
            n,
            allele_count,
            score,
            dosage_ss * (n_cases * (n - n_cases) / safe_n) / (safe_n - 1),
        ]
    )


def trend_terms() -> list[Column]:
    """Build aggregates that sum ``score`` and its variance ``information`` over strata.

    Each row is a stratum of ``n`` samples, with ``sum_x``, ``sum_xx``, ``sum_y`` and ``sum_xy`` for
    an exposure x and a 0/1 outcome y. The differences are computed in integer arithmetic.
    """
    sum_squares_product = "(n * sum_xx - sum_x * sum_x) / n * (sum_y * (n - sum_y) / n)"
    return named(
        score="sum((n * sum_xy - sum_x * sum_y) / n)",
        information=f"sum({sum_squares_product} / greatest(n - 1, 1))",
    )


def with_trend_test(totals: DataFrame) -> DataFrame:
    """Keep the ``trend_terms`` rows with positive ``information`` and add ``chi2`` and ``p``."""
    raw_chi2 = "score * score / information"
    chi2 = F.expr(f"IF({raw_chi2} < {_NEGLIGIBLE_CHI2}, 0, {raw_chi2})")
    tested = totals.where("information > 0").withColumn("chi2", chi2)
    return tested.withColumn("p", two_sided_p_column(F.sqrt("chi2")))


def fit_null_models(design: DataFrame, analysis: AnalysisSettings) -> DataFrame:
    """Fit a covariate-only logistic regression for each group that has both cases and controls.

    Persons with identical covariates are pre-aggregated into counts. Covariates are ages, codes and
    their products, so each fit uses a few hundred rows regardless of group size.
    """
    phenotype = analysis.phenotype
    terms = list(analysis.covariates)

    def fit_group(key: tuple, batches: Batches) -> Iterator[Columns]:
        patterns = pa.Table.from_batches(list(batches))
        counts = patterns["count"].to_numpy()
        is_case = patterns[phenotype].to_numpy() == 1
        if is_case.any() and not is_case.all():
            columns = [
                np.ones(len(counts)),
                *(patterns[term].to_numpy() for term in terms),
            ]
            fit = fit_model(np.column_stack(columns), is_case, counts)
            yield {
                "superpopulation": str(key[0]),
                "term": ["INTERCEPT", *terms],
                "n_persons": int(counts.sum()),
                "n_cases": int(counts[is_case].sum()),
                "beta": fit.beta,
                "se": fit.se,
                "status": fit.status.label,
            }

    schema = """superpopulation string, term string, n_persons bigint, n_cases bigint,
                beta double, se double, status string"""
    pattern_counts = design.groupBy(analysis.group_by, phenotype, *terms).count()
    return map_groups(pattern_counts, [analysis.group_by], fit_group, schema)


def regression_samples(design: DataFrame, analysis: AnalysisSettings) -> DataFrame:
    """Convert a design table to the sample selection that ``logistic_scan`` expects."""
    group_expr = f"string({analysis.group_by}) AS group"
    return design.selectExpr(
        "IID AS iid", group_expr, analysis.phenotype, *analysis.covariates
    )


def with_components(samples: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``pcs_1`` to ``pcs_22``, the arrays of PC scores used as covariates per chromosome.

    Samples without principal components, such as those not on the genotyping array, are dropped.
    """
    by_sample = components.groupBy("iid", "group").agg(
        *named(scores="map_from_entries(collect_list(struct(left_out_chr, scores)))")
    )
    genome_wide_pcs = f"scores['{NO_CHROMOSOME_LEFT_OUT}']"
    pc_exprs = (
        f"coalesce(scores['{name}'], {genome_wide_pcs}) AS pcs_{name}"
        for name in AUTOSOMES
    )
    return samples.join(by_sample, ["iid", "group"]).selectExpr(
        *samples.columns, *pc_exprs
    )


def logistic_scan(
    genotypes: Genotypes, analysis: AnalysisSettings, use_components: bool = False
) -> DataFrame:
    """Estimate the covariate-adjusted per-allele log odds ratio for each variant and group.

    A variant is tested in a group if its called samples there include a case and a control and it
    meets the minor allele frequency threshold. For null estimates, ``status`` reports whether the
    likelihood has no unique finite maximum or the fit failed to converge. ``use_components`` also
    adjusts for the PC scores added by ``with_components``.
    """

    def build_models(
        samples: Samples, chromosome: str | None
    ) -> dict[str, VariantModel]:
        columns = [
            np.ones(len(samples)),
            *(samples[term] for term in analysis.covariates),
        ]
        design = np.column_stack(columns)
        is_case = samples[analysis.phenotype] == 1
        pcs = samples.column(f"pcs_{chromosome}") if chromosome else None
        models = {}
        for group, members in samples.groups.items():
            group_design = design[members]
            if pcs is not None:
                group_pcs = (
                    pcs[members].flatten().to_numpy().reshape(len(group_design), -1)
                )
                group_design = np.hstack([group_design, group_pcs])
            models[group] = VariantModel(group_design, is_case[members])
        return models

    def process_blocks(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        is_case = samples[analysis.phenotype] == 1
        for chromosome, chr_blocks in (
            group_sorted_blocks(blocks, "chr") if use_components else [(None, blocks)]
        ):
            models = build_models(samples, chromosome)
            for block in chr_blocks:
                for group, members in samples.groups.items():
                    rows, results = _test_group(
                        block.calls[:, members],
                        is_case[members],
                        models[group],
                        analysis.min_maf,
                    )
                    yield block.emit(rows, superpopulation=group, **results)

    genotypes = genotypes.in_enough_tasks()
    if use_components:
        genotypes = genotypes.transform(
            lambda variants: variants.sortWithinPartitions("chr")
        )
    schema = """superpopulation string, n_samples bigint, n_cases bigint,
                beta double, se double, p double, status string"""
    return genotypes.scan(process_blocks, schema, [*_LOCUS_COLUMNS, "variant_id"])


def _test_group(
    calls: np.ndarray, is_case: np.ndarray, model: VariantModel, min_maf: float
) -> tuple[np.ndarray, Columns]:
    counts = count_calls(calls)
    n_cases = count_true(calls[:, is_case] != MISSING, axis=1)
    rows = np.flatnonzero(
        (n_cases > 0) & (n_cases < counts.n_called) & (counts.maf >= min_maf)
    )
    beta, se, status = model.effects(calls[rows])
    labels = pa.array([fit_status.label for fit_status in FitStatus]).take(status)
    sizes = {"n_samples": counts.n_called[rows], "n_cases": n_cases[rows]}
    return rows, {
        **sizes,
        "beta": beta,
        "se": se,
        "p": two_sided_p(beta / se),
        "status": labels,
    }


def meta_analyse(group_results: DataFrame, analysis: AnalysisSettings) -> DataFrame:
    """Pool ``logistic_scan`` results by inverse variance, with Cochran's Q for heterogeneity."""
    cochran_q = "sum(weight * beta * beta) - pow(sum(weight * beta), 2) / sum(weight)"
    return (
        filter_pooled_groups(group_results, analysis)
        .where("beta IS NOT NULL")
        .selectExpr("*", "1 / (se * se) AS weight")
        .groupBy(*_LOCUS_COLUMNS, "variant_id")
        .agg(
            *named(
                n_groups="int(count(*))",
                n_samples="sum(n_samples)",
                beta="sum(weight * beta) / sum(weight)",
                se="1 / sqrt(sum(weight))",
                heterogeneity_q=f"IF(count(*) > 1, greatest({cochran_q}, 0), NULL)",
            )
        )
        .withColumn("p", two_sided_p_column(F.expr("beta / se")))
    )


def inflation(test_results: DataFrame) -> DataFrame:
    """Compute genomic inflation per phenotype: approximate median ``chi2`` over the null median."""
    return (
        test_results.groupBy("phenotype")
        .agg(
            *named(
                n_tests="count(*)", median_chi2="percentile_approx(chi2, 0.5D, 10000)"
            )
        )
        .selectExpr("*", f"median_chi2 / {_NULL_MEDIAN_CHI2}D AS inflation")
    )
