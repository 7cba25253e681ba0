"""Genotype PCA per sample group, with optional leave-one-chromosome-out (LOCO).

The components are the leading eigenvectors of K, the sample-by-sample matrix of products of
standardised calls, averaged over the group's polymorphic variants. A *problem* is the eigenproblem
for one such K, defined by a group and at most one excluded chromosome.

K is never materialised. Variants are filtered once and stored packed by group. Each iteration is
one Spark job: tasks multiply their variants by the search directions of many problems at once, then
one task per problem sums the partial products and updates its ``Subspace``. A subspace has a fixed
number of values per sample and is saved to shared storage, where only the latest iteration is kept.
Each task chooses the cheaper multiplication order based on the number of samples in the group.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from cohortloom.functions.batches import (
    Batches,
    Columns,
    iter_sorted_groups,
    map_partitions,
    iter_rows,
    slice_batches,
)
from cohortloom.functions.calls import (
    BED,
    matrix_to_binary,
    decode_call_matrix,
    count_calls,
    standardise,
)
from cohortloom.functions.expressions import union_by_name, sql_string_list
from cohortloom.functions.runs import iter_bounded_slices
from cohortloom.functions.subspace import Subspace, initial_basis, subspace_dimension
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.samples import Samples
from cohortloom.session import (
    get_cpu_bound_partitions,
    new_scratch_folder,
    materialize_to_parquet,
    workspace,
)
from cohortloom.sources import files

NO_CHROMOSOME_LEFT_OUT = "none"

# A component has converged when norm(K v - eigenvalue * v) <= TOLERANCE * eigenvalue.
TOLERANCE = 0.005

# Per-task memory budget for search directions. Only a single oversized problem can exceed it.
TASK_BYTES = 256 << 20

_MAX_STEPS = 100
_MIN_VARIANTS_PER_TASK = 1024
_CALLS_PER_BATCH = 1 << 23
_SCORES_SCHEMA = "group string, left_out int, iid bigint, eigenvalues array<double>, scores array<double>"


class _EigenProblem(NamedTuple):
    """A single eigenproblem. ``state`` is its file path prefix, or None before the first iteration."""

    group_no: int
    left_out: int
    n_samples: int
    state: str | None = None

    def directions(self, n_components: int) -> np.ndarray:
        if self.state is None:
            return initial_basis(self.n_samples, n_components)
        return self.load("directions")

    def load(self, name: str) -> np.ndarray:
        with files.open_input(f"{self.state}.{name}") as stream:
            return pa.ipc.read_tensor(stream).to_numpy()

    def save(self, **matrices: np.ndarray) -> None:
        for name, matrix in matrices.items():
            with files.open_output(f"{self.state}.{name}") as stream:
                pa.ipc.write_tensor(
                    pa.Tensor.from_numpy(np.ascontiguousarray(matrix)), stream
                )


def compute_principal_components(
    genotypes: Genotypes,
    n_components: int,
    left_out: Sequence[str] = (NO_CHROMOSOME_LEFT_OUT,),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return (group, left_out_chr, iid, eigenvalues, scores), with unit-norm components per group."""
    spark = genotypes.variants.sparkSession
    names = f"array({sql_string_list(left_out)})"
    groups = sorted(genotypes.axis.group_sizes)
    sizes = enumerate(genotypes.axis.group_sizes[group] for group in groups)
    unsolved = dict(
        enumerate(
            _EigenProblem(group_no, i, n)
            for group_no, n in sizes
            for i in range(len(left_out))
        )
    )
    solved = []
    with (
        workspace(spark, "components") as store,
        files.staging_folder(new_scratch_folder(spark, "components")) as results,
        ExitStack() as state_cleanup,
    ):
        calls = store(_pack_calls_by_group(genotypes, groups, names))
        for _ in range(_MAX_STEPS):
            if not unsolved:
                break
            with state_cleanup.pop_all():
                folder = state_cleanup.enter_context(files.staging_folder(results))
                advance_fn = partial(
                    _advance_solvers, unsolved, n_components, tolerance, folder, results
                )
                updates = _run_iteration(calls, unsolved, n_components, advance_fn)
            for problem_id, state, converged in updates:
                unsolved[problem_id] = unsolved[problem_id]._replace(state=state)
                if converged:
                    solved.append(unsolved.pop(problem_id))
        if unsolved:
            raise RuntimeError(f"{len(unsolved)} sets of components did not converge")
        scores = materialize_to_parquet(
            _build_scores_df(spark, genotypes, groups, solved), "components"
        )
    return scores.selectExpr(
        "group", f"{names}[left_out] AS left_out_chr", "iid", "eigenvalues", "scores"
    )


def explode_components(components: DataFrame, *keep: str) -> DataFrame:
    """Explode ``compute_principal_components`` output to ``keep``, iid, pc (1-based), eigenvalue, score."""
    return components.selectExpr("*", "posexplode(scores) AS (no, score)").selectExpr(
        *keep, "iid", "no + 1 AS pc", "eigenvalues[no] AS eigenvalue", "score"
    )


def _pack_calls_by_group(
    genotypes: Genotypes, groups: Sequence[str], names: str
) -> DataFrame:
    """Pack calls into one row per group and polymorphic variant. ``left_out`` is -1 if never excluded."""

    def pack_calls(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        for block in blocks:
            for group_no, group in enumerate(groups):
                calls = block.calls[:, samples.groups[group]]
                polymorphic_rows = np.flatnonzero(count_calls(calls).maf > 0)
                records = matrix_to_binary(BED.pack(calls[polymorphic_rows]))
                yield block.emit(polymorphic_rows, group_no=group_no, calls=records)

    left_out_expr = f"int(array_position({names}, chr)) - 1 AS left_out"
    indexed = genotypes.transform(
        lambda variants: variants.selectExpr("*", left_out_expr)
    )
    packed = indexed.scan(
        pack_calls, "group_no int, calls binary", ["variant_no", "left_out"]
    )
    # A task's shuffle output is as large as its search directions, so amortise it over many variants.
    n_tasks = genotypes.variants.count() // _MIN_VARIANTS_PER_TASK + 1
    n_tasks = min(n_tasks, get_cpu_bound_partitions(packed.sparkSession))
    repartitioned = packed.repartition(n_tasks, "variant_no")
    return repartitioned.sortWithinPartitions("group_no", "left_out", "variant_no")


def _run_iteration(
    calls: DataFrame,
    problems: Mapping[int, _EigenProblem],
    n_components: int,
    advance_fn: Callable,
) -> list[Row]:
    spark = calls.sparkSession
    schema = "problem int, n_variants bigint, product binary"
    # Add a placeholder row per problem so that problems with no variants are still processed.
    dfs = [
        spark.sql(f"SELECT explode(array({', '.join(map(str, problems))})) AS problem")
    ]
    for batch in _batch_problems(problems, n_components):
        batch_calls = calls.where(
            calls.group_no.isin(*{problem.group_no for problem in batch.values()})
        )
        batch_calls = batch_calls.coalesce(get_cpu_bound_partitions(spark))
        dfs.append(
            map_partitions(
                batch_calls,
                partial(_compute_partial_products, batch, n_components),
                schema,
            )
        )
    n_tasks = min(len(problems), get_cpu_bound_partitions(spark))
    products = union_by_name(*dfs).repartitionById(n_tasks, "problem")
    update_schema = "problem int, state string, converged boolean"
    return map_partitions(
        products.sortWithinPartitions("problem"), advance_fn, update_schema
    ).collect()


def _batch_problems(
    problems: Mapping[int, _EigenProblem], n_components: int
) -> Iterator[dict[int, _EigenProblem]]:
    """Split problems into batches sized to the task memory budget. Each batch needs its own scan."""
    items = list(problems.items())
    n_bytes = [
        8 * problem.n_samples * subspace_dimension(n_components) for _, problem in items
    ]
    return (
        dict(items[batch_slice])
        for batch_slice in iter_bounded_slices(np.array(n_bytes), TASK_BYTES)
    )


def _compute_partial_products(
    problems: Mapping[int, _EigenProblem], n_components: int, batches: Batches
) -> Iterator[Columns]:
    """Yield each problem's product with its search directions, summed over this task's variants."""
    for group_no, rows in iter_sorted_groups(batches, "group_no"):
        group_problems = {
            problem_id: problem
            for problem_id, problem in problems.items()
            if problem.group_no == group_no
        }
        matrices = [
            problem.directions(n_components) for problem in group_problems.values()
        ]
        widths = [matrix.shape[1] for matrix in matrices]
        directions = np.hstack(matrices)
        left_out = np.array([problem.left_out for problem in group_problems.values()])
        blocks = slice_batches(rows, max(_CALLS_PER_BATCH // max(directions.shape), 32))
        multiply = (
            _multiply_via_gram_matrix
            if len(directions) <= 2 * sum(widths)
            else _multiply_via_projection
        )
        products, counts = multiply(blocks, directions, np.repeat(left_out, widths))
        problem_products = np.hsplit(products, np.cumsum(widths)[:-1])
        for (problem_id, problem), product in zip(
            group_problems.items(), problem_products, strict=True
        ):
            n_variants = counts.total() - counts[problem.left_out]
            yield {
                "problem": problem_id,
                "n_variants": n_variants,
                "product": product.tobytes(),
            }


def _multiply_via_projection(
    blocks: Batches, directions: np.ndarray, left_out: np.ndarray
) -> tuple[np.ndarray, Counter]:
    """Return X'(X d) for each direction d, and the variant count per ``left_out`` index.

    X holds the standardised calls, excluding the chromosome left out for that direction.
    """
    products = np.zeros_like(directions)
    counts = Counter()
    for block in blocks:
        values = standardise(decode_call_matrix(block["calls"], len(directions)))[0]
        chromosomes = block["left_out"].to_numpy()
        products += values.T @ (
            (values @ directions) * (chromosomes[:, None] != left_out)
        )
        counts.update(chromosomes.tolist())
    return products, counts


def _multiply_via_gram_matrix(
    blocks: Batches, directions: np.ndarray, left_out: np.ndarray
) -> tuple[np.ndarray, Counter]:
    """Return the same result as ``_multiply_via_projection``, computed as (X'X) d.

    This is cheaper for small groups because the per-variant cost is shared by all directions.
    """
    n_samples, counts = len(directions), Counter()
    total_gram = np.zeros((n_samples, n_samples))
    excluded_products = np.zeros_like(directions)
    for chromosome, chromosome_blocks in iter_sorted_groups(blocks, "left_out"):
        chromosome_gram = np.zeros_like(total_gram)
        exclude_mask = left_out == chromosome
        for block in chromosome_blocks:
            values = standardise(decode_call_matrix(block["calls"], n_samples))[0]
            chromosome_gram += values.T @ values
            counts[chromosome] += len(values)
        total_gram += chromosome_gram
        excluded_products[:, exclude_mask] += (
            chromosome_gram @ directions[:, exclude_mask]
        )
    return total_gram @ directions - excluded_products, counts


def _advance_solvers(
    problems: Mapping[int, _EigenProblem],
    n_components: int,
    tolerance: float,
    folder: str,
    results: str,
    batches: Batches,
) -> Iterator[Columns]:
    """Sum each problem's partial products, update its subspace and save the new state.

    File names include the task attempt ID, so only output from the attempt Spark accepts is used.
    """
    for problem_id, rows in iter_sorted_groups(batches, "problem"):
        problem = problems[problem_id]
        directions = problem.directions(n_components)
        products = np.zeros_like(directions)
        n_variants = 0
        for row in iter_rows(rows):
            if row["n_variants"]:
                products += np.frombuffer(row["product"]).reshape(products.shape)
                n_variants += row["n_variants"]
        previous = problem.state and Subspace(*map(problem.load, Subspace._fields))
        subspace = Subspace.spanning(
            previous, directions, products / max(n_variants, 1), n_components
        )
        next_directions = subspace.next_directions(n_components)
        # The initial directions are random, so small values in the first iteration do not imply convergence.
        converged = not next_directions.size or bool(
            previous and subspace.has_settled(n_components, tolerance)
        )
        state_prefix = f"{results if converged else folder}/{problem_id}-{TaskContext.get().taskAttemptId()}"
        if converged:
            problem._replace(state=state_prefix).save(
                **subspace.leading(n_components)._asdict()
            )
        else:
            problem._replace(state=state_prefix).save(
                **subspace._asdict(), directions=next_directions
            )
        yield {"problem": problem_id, "state": state_prefix, "converged": converged}


def _build_scores_df(
    spark: SparkSession,
    genotypes: Genotypes,
    groups: Sequence[str],
    solved: Sequence[_EigenProblem],
) -> DataFrame:
    load_samples = genotypes.axis.load

    def load_scores(batches: Batches) -> Iterator[Columns]:
        samples = load_samples()
        for problem in (solved[row["id"]] for row in iter_rows(batches)):
            group = groups[problem.group_no]
            values = problem.load("values")
            offsets = np.arange(problem.n_samples + 1) * len(values)
            eigenvalues = np.tile(values, problem.n_samples)
            scores = problem.load("basis").ravel()
            yield {
                "group": group,
                "left_out": problem.left_out,
                "iid": samples["iid"][samples.groups[group]],
                "eigenvalues": pa.LargeListArray.from_arrays(offsets, eigenvalues),
                "scores": pa.LargeListArray.from_arrays(offsets, scores),
            }

    return map_partitions(spark.range(len(solved)), load_scores, _SCORES_SCHEMA)
