"""Conversion between variant rows and long format (one row per call).

Long format has a row for every variant and sample, so it suits a few variants or small datasets.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Batches, Columns, map_groups
from cohortloom.functions.calls import BED, MISSING
from cohortloom.functions.expressions import named
from cohortloom.operators.genotypes import Block, Genotypes
from cohortloom.operators.samples import Samples
from cohortloom.sources.schemas import ddl


def to_long(genotypes: Genotypes, keep: Sequence[str]) -> DataFrame:
    """Return ``keep``, iid and dosage per variant and selected sample; missing calls are null."""

    def explode_calls(blocks: Iterator[Block], samples: Samples) -> Iterator[Columns]:
        for block in blocks:
            rows, columns = np.indices(block.calls.shape).reshape(2, -1)
            calls = block.calls.ravel()
            dosage = pa.array(calls, mask=calls == MISSING)
            yield block.emit(rows, iid=samples["iid"][columns], dosage=dosage)

    return genotypes.scan(explode_calls, "iid bigint, dosage int", keep)


def from_long(
    calls: DataFrame, sample_sheet: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per ``key``, with calls packed into ``bed_record`` in ``sample_sheet`` order.

    A call is missing if it is null, absent, or duplicated with conflicting dosages.
    """
    n_samples = sample_sheet.count()
    dtypes = dict(calls.dtypes)
    valid_dosage = (
        "IF(dosage NOT IN (0, 1, 2), raise_error('a dosage is not 0, 1 or 2'), dosage)"
    )
    deduplicated = (
        calls.groupBy(*key, "iid")
        .agg(
            *named(
                call=f"IF(min({valid_dosage}) = max(dosage), max(dosage), {MISSING})"
            )
        )
        .join(sample_sheet.select("iid", "sample_idx"), "iid")
    )

    def pack_variant(key_values: tuple, batches: Batches) -> Iterator[Columns]:
        row = np.full(n_samples, MISSING, np.uint8)
        for batch in batches:
            row[batch["sample_idx"].to_numpy()] = batch["call"].to_numpy()
        yield dict(
            zip(key, key_values, strict=True), bed_record=BED.pack(row).tobytes()
        )

    schema = ddl({name: dtypes[name] for name in key} | {"bed_record": "binary"})
    return map_groups(deduplicated, key, pack_variant, schema)
