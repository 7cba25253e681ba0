"""Reader for sequencing deliveries stored as rows of ``file_no``, .pgen bytes and .pvar bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.errors import InputError
from cohortloom.functions.batches import Batches, Columns, map_partitions
from cohortloom.functions.tracks import variants_per_batch
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.numbering import sort_and_add_row_number
from cohortloom.session import get_cpu_bound_partitions
from cohortloom.sources.pgen import RECORD_COLUMNS, PgenFile
from cohortloom.sources.schemas import ddl
from cohortloom.sources.shards import PVAR_COLUMNS, parse_variant_metadata


def read_deliveries(
    deliveries: DataFrame, n_samples: int, accept_loss: bool = False
) -> DataFrame:
    """Return all variants with packed calls, phase and dosage, numbered in delivery order.

    Each .pvar line must start with CHROM, POS, ID, REF and ALT. ``accept_loss`` is passed to
    ``PgenFile``.
    """
    batch_size = variants_per_batch(RECORD_COLUMNS, n_samples)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for delivery_id, file_no, content, pvar_lines in zip(
                *batch.columns, strict=True
            ):
                reader = PgenFile(
                    f"delivery {delivery_id}", accept_loss, content.as_buffer()
                )
                lines = pvar_lines.values
                if (len(lines), n_samples) != (reader.n_variants, reader.n_samples):
                    raise InputError(
                        f"{reader.name} lists {len(lines)} variants of {n_samples} samples, "
                        f"but its calls are for {reader.n_variants} and {reader.n_samples}"
                    )
                for start in range(0, len(lines), batch_size):
                    indices = np.arange(start, min(start + batch_size, len(lines)))
                    keys = {"file_no": file_no.as_py(), "line_no": indices}
                    yield keys | {"line": lines.take(pa.array(indices))} | reader.read(
                        indices
                    )

    lines_expr = (
        r"regexp_extract_all(string(pvar), '(?md)^[^#\r\n][^\r\n]*', 0) AS lines"
    )
    file_order_df = broadcast_if_small(
        sort_and_add_row_number(deliveries.select("file_no"), "place", ["file_no"])
    )
    numbered_df = deliveries.join(file_order_df, "file_no").selectExpr(
        "file_no", "place", "pgen", lines_expr
    )
    # Decoding is CPU-intensive relative to file size, so repartition to use all task slots.
    partitioned_df = numbered_df.repartition(
        get_cpu_bound_partitions(deliveries.sparkSession), "place"
    )
    schema = f"file_no bigint, line_no bigint, line string, {ddl(RECORD_COLUMNS)}"
    decoded_df = map_partitions(partitioned_df, decode_partition, schema)
    field_exprs = (
        rf"split_part(line, '\t', {i}) AS {name}"
        for i, name in enumerate(PVAR_COLUMNS, 1)
    )
    return parse_variant_metadata(
        decoded_df.selectExpr("*", *field_exprs), *RECORD_COLUMNS
    )
