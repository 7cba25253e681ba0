"""Per-group allele frequencies, variant metric quantiles and rare variant carriers."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Columns
from cohortloom.functions.calls import MISSING, count_calls
from cohortloom.functions.expressions import named
from cohortloom.operators.array_qc import MAF, MISSING_RATE
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.samples import Samples

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_group_frequencies(genotypes: Genotypes, min_maf: float) -> DataFrame:
    """Compute minor allele frequency per variant and group, keeping values of at least ``min_maf``."""

    def compute_frequencies(
        blocks: Iterator[Block], samples: Samples
    ) -> Iterator[Columns]:
        for block in blocks:
            for group, members in samples.groups.items():
                counts = count_calls(block.calls[:, members])
                yield block.emit(
                    superpopulation=group,
                    n_called=counts.n_called,
                    alt_copies=counts.copies,
                    maf=counts.maf,
                )

    schema = "superpopulation string, n_called bigint, alt_copies bigint, maf double"
    frequencies = genotypes.scan(compute_frequencies, schema, ["variant_no"])
    return frequencies.where(f"n_called > 0 AND maf >= {min_maf}D")


def find_rare_variant_carriers(
    genotypes: Genotypes,
    frequency_threshold: float,
    keep: Sequence[str] = ("variant_no",),
) -> DataFrame:
    """Return one row per carrier and variant with alternate allele frequency below the threshold."""

    def find_carriers(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        sample_ids = samples["iid"]
        for block in blocks:
            counts = count_calls(block.calls)
            rare_indices = np.flatnonzero(
                (counts.copies > 0) & (counts.frequency < frequency_threshold)
            )
            calls = block.calls[rare_indices]
            rows, carriers = np.nonzero((calls != 0) & (calls != MISSING))
            yield block.emit(
                rare_indices[rows],
                iid=sample_ids[carriers],
                dosage=calls[rows, carriers],
                alt_copies=counts.copies[rare_indices[rows]],
            )

    return genotypes.scan(
        find_carriers, "iid bigint, dosage int, alt_copies bigint", keep
    )


def compute_variant_quantiles(
    datasets: Mapping[str, Genotypes], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of missing rate and MAF over variants with at least one call."""
    counts = (
        genotypes.counts(keep=()).selectExpr(f"'{dataset}' AS dataset", "*")
        for dataset, genotypes in datasets.items()
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    labels = ", ".join(map(str, percentiles))
    return (
        reduce(DataFrame.union, counts)
        .where("n0 + n1 + n2 > 0")
        .selectExpr(
            "dataset",
            f"stack(2, 'missing_rate', {MISSING_RATE}, 'maf', {MAF}) AS (metric, value)",
        )
        .groupBy("dataset", "metric")
        .agg(
            *named(
                n_variants="count(*)",
                cuts=f"percentile_approx(value, array({fractions}), 2000)",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({labels}), cuts)) AS (percentile, approx_value)",
        )
        .select("dataset", "metric", "percentile", "n_variants", "approx_value")
    )
