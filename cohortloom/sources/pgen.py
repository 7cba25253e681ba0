"""Random-access reader and parallel writer for compressed sequencing calls in .pgen files."""

import math
import struct
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.functions import pgen_records
from cohortloom.functions.batches import Batches, Columns, map_partitions, slice_batches
from cohortloom.functions.calls import (
    BED,
    matrix_to_binary,
    decode_call_matrix,
    genotype_column,
    record_size,
)
from cohortloom.functions.expressions import named, sql_string_list
from cohortloom.functions.pgen_records import Variants
from cohortloom.functions.runs import lengths_to_offsets
from cohortloom.functions.tracks import (
    DOSAGE,
    PHASE,
    TRACKS,
    track_columns,
    variants_per_batch,
)
from cohortloom.operators.numbering import add_row_number
from cohortloom.session import get_cpu_bound_partitions
from cohortloom.sources import files
from cohortloom.sources.assembly import write_files
from cohortloom.sources.text import format_unquoted_line

# Header fields: two magic bytes, storage mode, variant count, sample count and format flags.
_HEADER = "<2sBIIB"
_HEADER_SIZE = struct.calcsize(_HEADER)
_MAGIC = bytes([0x6C, 0x1B])
_FIXED_WIDTH, _VARIABLE_WIDTH = 0x02, 0x10
# One byte per record type, four per record length, and no provisional reference alleles.
_HEADER_FORMAT_FLAGS = 0x47
_INDEX_BYTES = 5
BLOCK_VARIANTS = 1 << 16

PVAR_HEADER = b"##fileformat=PVARv1.0\n##source=cohortloom\n#CHROM\tPOS\tID\tREF\tALT\n"
ALT_FIELD = "IF(size(alt_alleles) = 0, '.', array_join(alt_alleles, ','))"
RECORD_COLUMNS = dict.fromkeys(["bed_record", *TRACKS], "binary")

_UNSUPPORTED_FLAGS = pgen_records.FURTHER_ALLELES | pgen_records.PHASED_DOSAGES


class PgenFile:
    """Random-access .pgen reader that holds the header a task needs to locate and decode variants.

    Reads calls, phase and dosages. A variant table cannot represent multiallelic calls or phased
    dosages, so reading a record that contains them raises an error unless ``accept_loss`` is set.
    If ``content`` is provided, ``name`` does not need to be a path.
    """

    def __init__(
        self, name: str, accept_loss: bool = False, content: pa.Buffer | None = None
    ) -> None:
        self.name = files.qualified(name) if content is None else name
        self._accept_loss = accept_loss
        self._content = content
        with self._open() as source:
            header = struct.unpack(
                _HEADER, source.read(_HEADER_SIZE).ljust(_HEADER_SIZE, b"\0")
            )
        magic, self._mode, self.n_variants, self.n_samples, self._layout = header
        if (
            magic != _MAGIC
            or self._mode not in (_FIXED_WIDTH, _VARIABLE_WIDTH)
            or self._layout & 8
        ):
            raise InputError(f"{name} is not a .pgen file of a supported storage mode")

    def read(self, variant_indices: np.ndarray) -> Columns:
        """Read ``RECORD_COLUMNS`` for the given indices, which should be ascending and nearby."""
        blocks, indices = np.divmod(variant_indices, BLOCK_VARIANTS)
        with self._open() as source:
            parts = [
                self._decode(source, i, indices[blocks == i]) for i in np.unique(blocks)
            ]
        decoded = Variants(*map(np.concatenate, zip(*parts, strict=True)))
        return {
            "bed_record": matrix_to_binary(BED.pack(decoded.calls)),
            "phase": PHASE.column(decoded.phase),
            "dosage": DOSAGE.column(decoded.dosage),
        }

    def _open(self) -> pa.NativeFile:
        if self._content is None:
            return files.open_input(self.name)
        return pa.BufferReader(self._content)

    def _fetch(self, source: pa.NativeFile, offset: int, size: int) -> np.ndarray:
        if offset + size > source.size():
            raise InputError(f"{self.name} ends before its last record")
        return np.frombuffer(source.read_at(size, offset), np.uint8)

    def _decode(
        self, source: pa.NativeFile, block: int, indices: np.ndarray
    ) -> Variants:
        types, offsets = self._index(source, block)
        if (
            n_lossy := np.count_nonzero(types[indices] & _UNSUPPORTED_FLAGS)
        ) and not self._accept_loss:
            raise InputError(
                f"{self.name}: at least {n_lossy} records hold further alternate alleles or phased "
                "dosages, which cannot be kept; set accept_loss to go on without them"
            )
        base_indices = np.flatnonzero(~pgen_records.depends_on_previous(types))
        read_indices = np.union1d(
            indices, base_indices[np.searchsorted(base_indices, indices, "right") - 1]
        )
        start = offsets[read_indices[0]]
        stop = offsets[read_indices[-1] + 1]
        content = self._fetch(source, start, stop - start)
        decoded = pgen_records.decode(
            types[read_indices], offsets[read_indices] - start, content, self.n_samples
        )
        return Variants(
            *(matrix[np.searchsorted(read_indices, indices)] for matrix in decoded)
        )

    def _index(
        self, source: pa.NativeFile, block: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the record types and the byte offsets of the record boundaries for a block."""
        first = block * BLOCK_VARIANTS
        count = min(BLOCK_VARIANTS, self.n_variants - first)
        allele_bytes = self._layout >> 4 & 3
        flag_bits = int(self._layout >> 6 == 3)
        if self._mode == _FIXED_WIDTH:
            start = _HEADER_SIZE + math.ceil(self.n_variants * flag_bits / 8)
            offsets = start + record_size(self.n_samples) * (
                first + np.arange(count + 1)
            )
            return np.full(count, pgen_records.PLAIN), offsets
        type_bits = 8 if self._layout & 4 else 4
        length_bytes = (self._layout & 3) + 1
        entry_bits = type_bits + 8 * (length_bytes + allele_bytes) + flag_bits
        n_blocks = math.ceil(self.n_variants / BLOCK_VARIANTS)
        start = _HEADER_SIZE + 8 * n_blocks + first * entry_bits // 8
        types = self._fetch(source, start, math.ceil(count * type_bits / 8))
        lengths = self._fetch(source, start + len(types), count * length_bytes)
        if type_bits == 4:
            types = np.column_stack([types & 15, types >> 4]).ravel()[:count]
        block_start = int(
            self._fetch(source, _HEADER_SIZE + 8 * block, 8).view("<u8")[0]
        )
        return types, block_start + lengths_to_offsets(
            pgen_records.little_endian(lengths, length_bytes)
        )


def write_variants(
    variants: DataFrame, n_samples: int, prefixes: Mapping[str, str]
) -> None:
    """Write a .pgen and a .pvar for each chromosome in ``prefixes``, sorted by ``variant_no``.

    Includes ``phase`` and ``dosage`` if present. Executors compress and write the records and write
    the index. To build the header, the driver collects only one size per block of 65,536 variants.
    """
    sorted_df = add_row_number(
        _compress_variants(variants, n_samples, list(prefixes)), "place"
    )
    counts = dict(sorted_df.groupBy("file_no").count().collect())
    n_variants = [counts.get(file_no, 0) for file_no in range(len(prefixes))]
    row_offsets = ", ".join(map(str, accumulate(n_variants, initial=0)))
    block_expr = (
        f"(place - array({row_offsets})[file_no]) DIV {BLOCK_VARIANTS} AS block"
    )
    sorted_df = sorted_df.selectExpr("*", block_expr)
    sizes = (
        sorted_df.groupBy("file_no", "block")
        .agg(*named(size="sum(length(record))"))
        .collect()
    )

    headers = {}
    for file_no, prefix in enumerate(prefixes.values()):
        block_sizes = [row.size for row in sorted(sizes) if row.file_no == file_no]
        headers[f"{prefix}.pgen"] = _build_header(
            n_variants[file_no], n_samples, block_sizes
        )
    headers |= {f"{prefix}.pvar": PVAR_HEADER for prefix in prefixes.values()}
    entries_expr = "posexplode(array(record_type, record_length)) AS (field, data)"
    index_df = sorted_df.selectExpr("file_no", "block", "place", entries_expr)
    content_df = sorted_df.selectExpr(
        f"stack(2, file_no, record, file_no + {len(prefixes)}, binary(line)) AS (file_no, data)"
    )
    write_files(
        headers, index_df.orderBy("file_no", "block", "field", "place"), content_df
    )


def _compress_variants(
    variants: DataFrame, n_samples: int, chromosomes: Sequence[str]
) -> DataFrame:
    """Return each variant's file number, .pvar line, record and index entries, in file order."""
    genotype_col = genotype_column(variants.columns)
    tracks = track_columns(variants.columns)
    batch_size = variants_per_batch(tracks, n_samples)

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, batch_size):
            track_matrices = {
                name: TRACKS[name].matrix(batch[name], n_samples) for name in tracks
            }
            decoded = Variants.of_calls(
                decode_call_matrix(batch[genotype_col], n_samples)
            )._replace(**track_matrices)
            types, records = pgen_records.encode(decoded)
            yield {
                "file_no": batch["file_no"],
                "line": batch["line"],
                "record_type": matrix_to_binary(types[:, None]),
                "record_length": [struct.pack("<I", len(record)) for record in records],
                "record": records,
            }

    line = format_unquoted_line(
        "chr", "pos", "coalesce(variant_id, '.')", "ref_allele", ALT_FIELD
    )
    file_no = F.expr(
        f"int(array_position(array({sql_string_list(chromosomes)}), chr)) - 1 AS file_no"
    )
    sorted_df = (
        variants.where(f"chr IN ({sql_string_list(chromosomes)})")
        .select(file_no, "variant_no", line.alias("line"), genotype_col, *tracks)
        .repartitionByRange(
            get_cpu_bound_partitions(variants.sparkSession), "file_no", "variant_no"
        )
        .sortWithinPartitions("file_no", "variant_no")
    )
    schema = "file_no int, line string, record_type binary, record_length binary, record binary"
    return map_partitions(sorted_df, compress_partition, schema)


def _build_header(n_variants: int, n_samples: int, block_sizes: Sequence[int]) -> bytes:
    first_record_offset = (
        _HEADER_SIZE + 8 * len(block_sizes) + _INDEX_BYTES * n_variants
    )
    *block_starts, _ = accumulate(block_sizes, initial=first_record_offset)
    fixed_header = struct.pack(
        _HEADER, _MAGIC, _VARIABLE_WIDTH, n_variants, n_samples, _HEADER_FORMAT_FLAGS
    )
    return fixed_header + struct.pack(f"<{len(block_starts)}Q", *block_starts)


def write_samples(
    samples: DataFrame, columns: Sequence[str], prefixes: Sequence[str]
) -> None:
    """Write the sample ``columns`` to an identical .psam per prefix, sorted by ``sample_idx``."""
    header = "#" + "\t".join(columns).upper() + "\n"
    line = format_unquoted_line(
        *(f"coalesce(string({name}), 'NA')" for name in columns)
    )
    file_no = F.expr(f"explode(sequence(0, {len(prefixes) - 1})) AS file_no")
    lines = samples.orderBy("sample_idx").select(file_no, line.alias("data"))
    write_files({f"{prefix}.psam": header.encode() for prefix in prefixes}, lines)
