"""Tests for linkage disequilibrium (LD), kinship, graph algorithms and PCA."""

import re
import tracemalloc
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortloom.operators import components, graphs, kinship, linkage
from cohortloom.operators.components import (
    explode_components,
    compute_principal_components,
)
from cohortloom.queries import build_standard_study, structure
from cohortloom.queries.common_sql import build_query
from cohortloom.queries.structure_sql import KINSHIP_PAIRS, LD_PAIRS
from cohortloom.session import get_checkpoint_folder
from cohortloom.settings import AUTOSOMES
from cohortloom.sources.files import mounted_path
from tests.brute_force import (
    load_filtered_calls,
    relationship_matrix,
    squared_correlation,
)
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import NO_CALL, make_array_genotypes, bed_record


def assert_maximal_independent(
    selection: list[tuple], edges: pd.DataFrame, nodes
) -> None:
    neighbours = {node: set() for node in nodes}
    for a, b in edges.iloc[:, :2].itertuples(index=False):
        neighbours[a].add(b)
        neighbours[b].add(a)
    selected = {node for node, _, is_selected in selection if is_selected}
    assert [row[:2] for row in selection] == sorted(
        (n, len(ns)) for n, ns in neighbours.items()
    )
    assert len(selected) < len(neighbours)
    assert all(
        (node in selected) != bool(ns & selected) for node, ns in neighbours.items()
    )


def assert_leading_eigenvectors(
    result: pd.DataFrame, calls: pd.DataFrame, tolerance: float
) -> None:
    matrix = relationship_matrix(calls.to_numpy())
    expected = np.linalg.eigvalsh(matrix)[::-1][:20]
    expected = expected[expected >= 1e-6]
    assert len(result) == len(expected) * len(matrix)
    if len(expected):
        eigvecs = (
            result.pivot(index="iid", columns="pc", values="score")
            .loc[calls.columns]
            .values
        )
        eigvals = result.groupby("pc").eigenvalue.first().to_numpy()
        np.testing.assert_allclose(eigvals, expected, rtol=tolerance)
        np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(len(eigvals)), atol=1e-6)
        residuals = np.linalg.norm(matrix @ eigvecs - eigvecs * eigvals, axis=0)
        assert (residuals <= tolerance * eigvals).all()


def test_ld_pruning_keeps_maximal_independent_set(spark, folder):
    variants, _ = load_filtered_calls(folder, "array")
    edges = run_sql(folder, LD_PAIRS).to_pandas()
    assert_maximal_independent(
        collect_sorted_rows(structure.ld_prune(spark, folder)), edges, variants.index
    )


def test_unrelated_samples_form_maximal_independent_set(spark, folder):
    _, calls = load_filtered_calls(folder, "array")
    edges = run_sql(folder, KINSHIP_PAIRS).to_pandas()
    selection = collect_sorted_rows(structure.unrelated_samples(spark, folder))
    assert_maximal_independent(selection, edges, calls.columns)


def test_splitting_dense_bins_preserves_ld_pairs(study, awkward_folder, monkeypatch):
    monkeypatch.setattr(linkage, "SLICE_VARIANTS", 3)
    pairs_df = linkage.find_correlated_pairs(study.filtered_array)
    assert_same_table(pairs_df, run_sql(awkward_folder, LD_PAIRS))


def test_ld_window_is_inclusive_across_bin_boundaries(spark):
    positions = [-41, -40, -31, -30, -1, 0, 9, 10, 29, 30, 39, 40, 40, 49, 50, 51, 80]
    genotypes = make_array_genotypes(
        spark, [[0, 1, 2, NO_CALL]] * 17, [("1", pos) for pos in positions]
    )
    pairs = combinations(enumerate(positions), 2)
    expected = [
        (a, b, 3, 1.0) for (a, pos_a), (b, pos_b) in pairs if pos_b - pos_a <= 10
    ]
    assert (
        collect_sorted_rows(linkage.find_correlated_pairs(genotypes, window=10))
        == expected
    )


def test_correlation_accumulates_across_sample_chunks(spark):
    rng = np.random.default_rng(0)
    base_calls = rng.integers(0, 4, 20_001)
    calls = np.stack(
        [base_calls, np.where(rng.random(len(base_calls)) < 0.8, base_calls, 1)]
    )
    x, y = np.where(calls == NO_CALL, np.nan, calls)
    expected = (
        0,
        1,
        np.count_nonzero(~np.isnan(x + y)),
        pytest.approx(squared_correlation(x, y)),
    )
    assert collect_sorted_rows(
        linkage.find_correlated_pairs(make_array_genotypes(spark, calls.tolist()))
    ) == [expected]


@pytest.mark.parametrize(("range_variants", "n_ranges"), [(None, 1), (100, 3)])
def test_tiling_samples_and_variants_preserves_kinship_pairs(
    study, awkward_folder, monkeypatch, range_variants, n_ranges
):
    monkeypatch.setattr(kinship, "_VARIANTS_AT_ONCE", 10)
    monkeypatch.setattr(kinship, "_MIN_BLOCK", 25)
    pairs_df = kinship.find_related_pairs(
        study.filtered_array, kinship.SECOND_DEGREE_MIN_KINSHIP, 70, range_variants
    )
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"Exchange .*task#.*, {6 * n_ranges}\)", plan)
    assert_same_table(pairs_df, run_sql(awkward_folder, KINSHIP_PAIRS))


def test_connected_components_span_partitions(
    spark, many_partitions, with_setting, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 40)
    with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    nodes = Random(0).sample(range(-(2**40), 2**40), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8, "a")
    result = graphs.connected_components(edges_df).toPandas()
    assert sorted(result.groupby("root").node.apply(sorted)) == sorted(
        map(sorted, chains)
    )


def test_distributed_greedy_selection_matches_sequential(
    spark, many_partitions, with_setting
):
    with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = Random(0)
    ranks = [rng.randrange(20) for _ in range(150)]
    edges = {tuple(rng.sample(range(150), 2)) for _ in range(250)}
    selected = set()
    for node in sorted(range(150), key=ranks.__getitem__):
        if not any(
            (node, other) in edges or (other, node) in edges for other in selected
        ):
            selected.add(node)
    ranked_edges = [(a, b, ranks[a], ranks[b]) for a, b in edges]
    cover_df = graphs.find_greedy_vertex_cover(
        spark.createDataFrame(ranked_edges, "a long, b long, rank_a int, rank_b int")
    )
    assert collect_sorted_rows(cover_df) == [
        (node,) for node in range(150) if node not in selected
    ]


def test_cohort_pca_returns_leading_eigenvectors(spark, folder):
    _, calls = load_filtered_calls(folder, "array")
    assert_leading_eigenvectors(
        structure.genotype_pca(spark, folder).toPandas(), calls, 0.005
    )


def test_loco_pca_leaves_out_each_chromosome_per_group(spark, folder):
    variants, calls = load_filtered_calls(folder, "array")
    members = run_sql(folder, build_query(" FROM grouped")).to_pandas()
    result = structure.loco_pca(spark, folder).toArrow().to_pandas()
    pcs_by_group_chr = dict(list(result.groupby(["superpopulation", "left_out_chr"])))
    for group, ids in (
        members[members.iid.isin(calls.columns)].groupby("superpopulation").iid
    ):
        for chromosome in AUTOSOMES:
            pcs = pcs_by_group_chr.pop((group, chromosome), result[:0])
            assert_leading_eigenvectors(
                pcs, calls.loc[variants.chr != chromosome, ids], 0.005
            )
    assert not pcs_by_group_chr


def test_pca_over_task_memory_budget_is_correct_and_removes_intermediate_files(
    spark, given_folder, monkeypatch
):
    monkeypatch.setattr(components, "TASK_BYTES", 1)
    checkpoint_dir = Path(mounted_path(get_checkpoint_folder(spark)))
    variants, calls = load_filtered_calls(given_folder, "array")
    genotypes = build_standard_study(spark, given_folder).filtered_array
    initial_paths = set(checkpoint_dir.iterdir())
    pcs = compute_principal_components(genotypes, 20, ["none", "1"])
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    result = explode_components(pcs, "left_out_chr").toArrow().to_pandas()
    for chromosome in ("none", "1"):
        pcs = result[result.left_out_chr == chromosome]
        assert_leading_eigenvectors(pcs, calls[variants.chr != chromosome], 0.005)


def test_pca_handles_mixed_group_sizes(spark):
    calls = np.random.default_rng(0).integers(0, 3, (60, 90))
    groups = ["small"] * 10 + ["large", "other"] * 40
    selection = spark.createDataFrame(list(enumerate(groups)), "iid long, group string")
    genotypes = make_array_genotypes(spark, calls.tolist(), selection=selection)
    result = explode_components(
        compute_principal_components(genotypes, 20), "group"
    ).toPandas()
    for group, group_calls in pd.DataFrame(calls.T.astype(float)).groupby(
        np.array(groups)
    ):
        assert_leading_eigenvectors(result[result.group == group], group_calls.T, 0.005)


def test_iterative_pca_omits_components_beyond_matrix_rank(spark):
    calls = np.random.default_rng(0).integers(0, 3, (5, 90))
    genotypes = make_array_genotypes(spark, calls.tolist())
    pcs = compute_principal_components(genotypes, 20, ["1", "2"])
    result = explode_components(pcs, "left_out_chr").toPandas()
    assert set(result.left_out_chr) == {"2"}
    assert_leading_eigenvectors(result, pd.DataFrame(calls.astype(float)), 0.005)


def test_partial_products_for_small_group_limit_peak_memory():
    rng = np.random.default_rng(0)
    calls = rng.integers(0, 4, (3000, 40))
    chromosomes = np.sort(rng.integers(-1, 21, 3000))
    records = [bed_record(row) for row in calls.tolist()]
    batch = pa.record_batch(
        {"group_no": [0] * 3000, "left_out": chromosomes, "calls": records}
    )
    problems = {index: components._EigenProblem(0, index, 40) for index in range(22)}
    tracemalloc.start()
    try:
        products = list(
            components._compute_partial_products(
                problems, 20, iter([batch[500:], batch[:500]])
            )
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    directions = problems[0].directions(20)
    for index, actual in zip(problems, products, strict=True):
        loco_calls = np.where(calls == NO_CALL, np.nan, calls)[chromosomes != index]
        expected = len(loco_calls) * relationship_matrix(loco_calls) @ directions
        assert (actual["problem"], actual["n_variants"]) == (index, len(loco_calls))
        np.testing.assert_allclose(
            np.frombuffer(actual["product"]), expected.ravel(), atol=1e-8
        )
    assert peak_bytes < 8 * len(calls) * len(problems) * directions.shape[1] / 4
