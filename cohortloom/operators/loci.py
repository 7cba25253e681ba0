"""LD clumping of associated variants into independent loci, and fine-mapping of each locus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import named
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.graphs import find_greedy_vertex_cover
from cohortloom.operators.linkage import build_linkage_graph
from cohortloom.session import checkpoint


@dataclass(frozen=True)
class ClumpRule:
    """Clumping thresholds: leads need p <= ``lead_p``, correlated neighbours p <= ``member_p``."""

    lead_p: float = 1e-4
    member_p: float = 1e-2
    window: int = 250_000
    min_r2: float = 0.5


def clump(
    tests: DataFrame, genotypes: Genotypes, rule: ClumpRule = ClumpRule()
) -> DataFrame:
    """Return ``trend_tests`` rows with p <= ``member_p``, plus ``lead_variant_no`` and ``is_lead``.

    In order of significance, each candidate becomes a lead unless it is correlated with an earlier
    lead. This is a greedy independent set on the graph of correlated candidates, computed in
    parallel. Each variant is then assigned to the most significant lead it is correlated with.
    """
    associated = tests.where(f"p <= {rule.member_p}D")
    hits = checkpoint(
        associated.selectExpr("*", "monotonically_increasing_id() AS hit")
    )
    hit_variants = broadcast_if_small(hits.select("variant_no"))
    graph = build_linkage_graph(
        genotypes.transform(
            lambda variants: variants.join(hit_variants, "variant_no", "left_semi")
        ),
        rule.window,
        rule.min_r2,
    )
    # Duplicate variants have identical statistics, so they get the same lead as their node.
    hits = checkpoint(hits.join(graph.variants, "variant_no"))
    candidates = hits.where(f"variant_no = node AND p <= {rule.lead_p}D").selectExpr(
        "phenotype",
        "node",
        "hit",
        "struct(-round(chi2, 6) AS weakness, variant_no) AS rank",
    )
    candidate_edges = (
        graph.links.toDF("node_a", "node_b")
        .join(candidates.toDF("phenotype", "node_a", "a", "rank_a"), "node_a")
        .join(
            candidates.toDF("phenotype", "node_b", "b", "rank_b"),
            ["phenotype", "node_b"],
        )
    )
    leads = candidates.join(
        find_greedy_vertex_cover(candidate_edges).toDF("hit"), "hit", "left_anti"
    )
    neighbours = graph.links.selectExpr("stack(2, a, b, b, a) AS (node, member)")
    assignments = (
        leads.join(neighbours, "node", "left")
        .selectExpr("phenotype", "explode(array(node, member)) AS node", "rank")
        .groupBy("phenotype", "node")
        .agg(*named(lead_variant_no="min(rank).variant_no"))
    )
    return hits.join(assignments, ["phenotype", "node"], "left").selectExpr(
        *tests.columns, "lead_variant_no", "lead_variant_no <=> variant_no AS is_lead"
    )


def get_tests_near_leads(
    tests: DataFrame, clumps: DataFrame, window: int = ClumpRule.window
) -> DataFrame:
    """Return all tests of the same phenotype within ``window`` bases of each ``lead_variant_no``.

    Uses a binned range join: tests match leads in the same or an adjacent window-sized bin.
    """
    bin_no = f"floor(pos / {window + 1})"
    leads = clumps.where("is_lead").selectExpr(
        "phenotype",
        "chr",
        "lead_variant_no",
        "pos AS lead_pos",
        f"explode(sequence({bin_no} - 1, {bin_no} + 1)) AS zone",
    )
    binned = tests.selectExpr("*", f"{bin_no} AS zone")
    nearby = binned.join(broadcast_if_small(leads), ["phenotype", "chr", "zone"])
    return nearby.where(f"abs(pos - lead_pos) <= {window}").drop("zone", "lead_pos")


def credible_sets(
    loci: DataFrame, coverage: float = 0.95, effect_sd: float = 0.2
) -> DataFrame:
    """Compute each variant's posterior probability of being the single causal variant in its locus.

    ``loci`` is the output of ``get_tests_near_leads``. The posterior is proportional to Wakefield's
    approximate Bayes factor, for a log odds ratio with prior standard deviation ``effect_sd``. The
    credible set is the smallest set of variants whose cumulative posterior reaches ``coverage``.
    """
    variance_ratio = f"({effect_sd**2}D * information)"
    by_locus = "PARTITION BY phenotype, lead_variant_no"
    rank_window = f"OVER ({by_locus} ORDER BY log_bayes_factor DESC, variant_no)"
    return (
        loci.where("lead_variant_no IS NOT NULL")
        .selectExpr(
            "*",
            f"(chi2 * {variance_ratio} / (1 + {variance_ratio}) - log1p({variance_ratio})) / 2 AS log_bayes_factor",
        )
        .selectExpr(
            "*",
            f"exp(log_bayes_factor - max(log_bayes_factor) OVER ({by_locus})) AS odds",
        )
        .selectExpr("*", f"odds / sum(odds) OVER ({by_locus}) AS posterior")
        .selectExpr(
            "phenotype",
            "lead_variant_no",
            "variant_no",
            "chr",
            "pos",
            "log_bayes_factor",
            "posterior",
            f"row_number() {rank_window} AS posterior_rank",
            f"sum(posterior) {rank_window} - posterior < {coverage}D AS in_credible_set",
        )
    )
