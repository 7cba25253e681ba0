"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are counted per cell, a combination of the three dimensions. Iterative proportional fitting
(raking) rescales the cell weights one dimension at a time until all marginals match their targets.
A cell's weight, capped at 1, is the sampling probability of each of its documents. All steps are
DataFrame operations.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.errors import SettingsError
from cohortloom.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_key,
    null_to_empty,
    exclude_documents,
)
from cohortloom.operators.broadcasting import fits_broadcast
from cohortloom.operators.salting import build_salt_column, with_group_aggregates
from cohortloom.session import (
    Materializer,
    checkpoint,
    materialize_to_parquet,
    workspace,
)

# Regex patterns that assign a topic to a text. The first match takes precedence.
TOPIC_RULES = {
    "legal": r"[Ll]icen[cs]e|[Cc]opyright|rights reserved",
    "technical": r"https?://| = |[{}]",
    "contact": r"\w@\w|\(\d{3}\) \d",
}
OTHER_TOPIC = "general"

CELLS_PER_TASK = 1 << 20
_SWEEPS_PER_CHECK = 8
_MAX_WEIGHT = 1e12

_log = logging.getLogger(__name__)

# Either target shares by value, or an exponent applied to the corpus's observed shares.
Target = Mapping[str, float] | float


@dataclass(frozen=True)
class Mixture:
    """Settings for sampling ``fraction`` of all tokens, distributed per column by ``targets``.

    An exponent of 1 preserves a column's shares, and smaller exponents flatten them. Null is
    treated as a regular value. Explicit shares are normalized over the values present in the data,
    and unlisted values get a share of zero. Sampling is without replacement, so when a value has
    too few tokens, its shortfall is redistributed to the other values.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 1.0}
    )
    fraction: float = 0.6
    tolerance: float = 1e-4
    max_sweeps: int = 48
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.targets or not 0 < self.fraction <= 1 or self.max_sweeps < 1:
            raise SettingsError(
                "a mixture needs a target, a sweep and a fraction from 0 to 1"
            )
        for name, target in self.targets.items():
            if (
                min(target.values(), default=-1) < 0
                if isinstance(target, Mapping)
                else target < 0
            ):
                raise SettingsError(
                    f"the target for {name} must not be empty or negative"
                )


def topic_by_rules(
    rules: Mapping[str, str] = TOPIC_RULES, text: str = "text"
) -> Column:
    """Derive a topic column from regex rules, for corpora without topic labels."""
    matches = (
        F.when(F.col(text).rlike(pattern), topic) for topic, pattern in rules.items()
    )
    return F.coalesce(*matches, F.lit(OTHER_TOPIC))


def calibrate(
    documents: DataFrame, mixture: Mixture = Mixture(), n_tokens: Column | None = None
) -> DataFrame:
    """Compute each document's sampling probability and whether it is selected.

    Returns ``doc_id``, the target columns, ``n_tokens``, ``probability`` and ``selected``.

    ``n_tokens`` defaults to the word count. A null or empty text has zero words but still gets its
    cell's probability. Selection hashes the id and seed, so it is deterministic across task retries
    and reruns. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the
    minimum text, and other columns are ignored. Empty input returns no rows. If the targets cannot
    all be met, a warning is logged and the weights from the last sweep are used.
    """
    if n_tokens is None:
        n_tokens = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
    target_cols = (F.col(name).cast("string").alias(name) for name in mixture.targets)
    token_counts = deduplicate_by_key(documents, "doc_id", "text").select(
        F.col("doc_id").cast("bigint"),
        F.struct(*target_cols).alias("cell"),
        F.coalesce(n_tokens, F.lit(0)).cast("bigint").alias("n_tokens"),
    )
    token_counts = materialize_to_parquet(token_counts, "token-counts")
    cells = rake(
        token_counts.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), mixture
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id"), 11) / 2.0**53
    )
    probabilities = _join_probabilities(
        token_counts, cells.select("cell", "probability")
    )
    selected = (uniform_draw < F.col("probability")).alias("selected")
    return probabilities.select("doc_id", "cell.*", "n_tokens", "probability", selected)


def sample_mixture(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the documents selected by ``calibrate``, preserving all columns."""
    return exclude_documents(
        documents, calibrate(documents, mixture).where("NOT selected")
    )


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a sampling ``probability`` to each cell using iterative proportional fitting.

    Expects one row per ``cell`` (a struct of the target columns) with its ``tokens`` count.
    """
    cell_counts = cells = checkpoint(cells)
    n_cells, n_tokens = cell_counts.agg(F.count("*"), F.sum("tokens")).first()
    budget = mixture.fraction * (n_tokens or 0)
    quota_cols = {name: f"wanted_{i}" for i, name in enumerate(mixture.targets)}
    probability = F.least("weight", F.lit(1.0))
    margin = F.col("margin")
    expected_tokens = probability * F.col("tokens")

    with workspace(cells.sparkSession, "raking") as store:
        with_margin = (
            partial(_with_distributed_margin, store)
            if n_cells > CELLS_PER_TASK
            else _with_local_margin
        )
        for name, target in mixture.targets.items():
            quota = _allocate_token_budget(
                cell_counts, F.col("cell")[name], target, budget, margin
            )
            cells = with_margin(cells, name, F.col("tokens")).withColumn(
                quota_cols[name], quota
            )
        cells = cells.withColumn("weight", F.lit(mixture.fraction))

        for sweep in range(0, mixture.max_sweeps, _SWEEPS_PER_CHECK):
            for name in list(quota_cols) * min(
                _SWEEPS_PER_CHECK, mixture.max_sweeps - sweep
            ):
                factor = F.coalesce(F.try_divide(quota_cols[name], margin), F.lit(1.0))
                weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
                weight = F.nvl2(quota_cols[name], weight, F.lit(0.0))
                cells = with_margin(cells, name, expected_tokens).withColumn(
                    "weight", weight
                )
            cells = cells.withColumn("miss", F.lit(0.0))
            for name in quota_cols:
                cell_error = F.greatest("miss", F.abs(margin - F.col(quota_cols[name])))
                cells = with_margin(cells, name, expected_tokens).withColumn(
                    "miss", cell_error
                )
            cells = checkpoint(cells)
            if (
                max_error := cells.agg(F.max("miss")).first()[0] or 0
            ) <= mixture.tolerance * budget:
                break
        else:
            _log.warning(
                "a target is still missed by %.2f%% of the tokens",
                100 * max_error / budget,
            )
    return cells.select("cell", "tokens", probability.alias("probability"))


def _with_local_margin(cells: DataFrame, name: str, amount: Column) -> DataFrame:
    """Set ``margin`` to the sum of ``amount`` over the cells with the same value of ``name``.

    Uses a single partition so that repeated sweeps need no shuffle. Intended for at most
    ``CELLS_PER_TASK`` cells.
    """
    window = Window.partitionBy(F.col("cell")[name])
    return cells.coalesce(1).withColumn("margin", F.sum(amount).over(window))


def _with_distributed_margin(
    store: Materializer, cells: DataFrame, name: str, amount: Column
) -> DataFrame:
    """Compute the same ``margin`` as ``_with_local_margin`` for any number of cells.

    Handles high cardinality and skew, e.g. when sources are hosts and most share one language.
    """
    # Wrap the key in a struct to make the join null-safe.
    group_key = F.struct(F.col("cell")[name].alias("value"))
    keyed = store(
        cells.drop("margin").withColumns({"value": group_key, "amount": amount})
    )
    return with_group_aggregates(keyed, ["value"], "cell", margin="sum(amount)").drop(
        "value", "amount"
    )


def _allocate_token_budget(
    cells: DataFrame, value: Column, target: Target, budget: float, available: Column
) -> Column:
    """Return each value's token quota, capped at ``available``, or null if the value is excluded.

    When a value has too few tokens for its share, the shortfall is redistributed to the other
    values until the allocation converges.
    """

    def target_share(value: Column, available: Column) -> Column:
        if not isinstance(target, Mapping):
            return F.pow(available, float(target))
        map_entries = (
            (F.lit(name), F.lit(float(share))) for name, share in target.items()
        )
        return F.nullifzero(F.try_element_at(F.create_map(*chain(*map_entries)), value))

    totals = cells.groupBy(value.alias("value")).agg(F.sum("tokens").alias("tokens"))
    totals = totals.withColumn("share", target_share(F.col("value"), F.col("tokens")))
    scale = 0.0
    while True:
        is_capped = F.col("share") * scale >= F.col("tokens")
        capped_tokens = F.zeroifnull(F.sum(F.when(is_capped, F.col("tokens"))))
        uncapped_share = F.sum(F.when(~is_capped, F.col("share")))
        new_scale = (
            totals.agg(F.try_divide(budget - capped_tokens, uncapped_share)).first()[0]
            or 0
        )
        if new_scale <= scale * (1 + 1e-9):
            break
        scale = new_scale
    quota = target_share(value, available) * scale
    return F.when(quota > available, available).otherwise(quota)


def _join_probabilities(token_counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Join cell probabilities to documents, salting the join if they are too large to broadcast."""
    if fits_broadcast(cells):
        return token_counts.join(F.broadcast(cells), "cell")
    salted_docs = token_counts.withColumn(
        "slice", build_salt_column(token_counts, "doc_id")
    )
    salted_cells = (
        salted_docs.select("cell", "slice").distinct().join(cells.hint("merge"), "cell")
    )
    return salted_docs.join(salted_cells.hint("merge"), ["cell", "slice"])
