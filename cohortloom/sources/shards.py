"""Sequencing shards: one .pgen, .pvar and .psam per chromosome, listed in a manifest."""

import csv
import io
import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import InputError
from cohortloom.functions.batches import Columns
from cohortloom.functions.expressions import named, sql_string_list
from cohortloom.session import checkpoint, run_concurrently
from cohortloom.sources import files, pgen
from cohortloom.sources.records_by_line import GenotypeTables, attach_records
from cohortloom.sources.text import split_and_number_lines, read_lines

ENDINGS = ("pgen", "pvar", "psam")
PVAR_COLUMNS = ("CHROM", "POS", "ID", "REF", "ALT")
# The low 32 bits of ``variant_no`` hold the variant's 1-based position in its file.
LINE_NO = f"variant_no % {1 << 32} AS line_no"

_CHROMOSOME = "regexp_replace(CHROM, '^chr', '') AS chr"


class Shard(NamedTuple):
    """A manifest entry. Without paths, it refers to that chromosome in the sequencing table."""

    chr: str
    calls: str = ""
    pvar: str = ""
    psam: str = ""

    @property
    def paths(self) -> list[str]:
        return [path for path in self[1:] if path]


def read_manifest(path: str) -> list[Shard]:
    """Read a headerless CSV of chromosome, .pgen, .pvar and .psam; the files must exist."""
    if not files.exists(path):
        raise InputError(f"the shard manifest {path} does not exist")
    with files.open_input(path) as source:
        rows = [row for row in csv.reader(source.read().decode().splitlines()) if row]
    shards = []
    for row in rows:
        shard = Shard(*(field.strip() for field in row[:4]))
        if (
            len(row) > 4
            or len(shard.paths) not in (0, 3)
            or not re.fullmatch(r"\w+", shard.chr)
        ):
            raise InputError(
                f"{path}: expected a chromosome and three paths, found {row}"
            )
        if missing := [name for name in shard.paths if not files.exists(name)]:
            raise InputError(
                f"{path}: chromosome {shard.chr} lacks {', '.join(missing)}"
            )
        shards.append(shard)
    if not shards:
        raise InputError(f"{path} lists no shards")
    if duplicates := [
        name for name, n in Counter(shard.chr for shard in shards).items() if n > 1
    ]:
        raise InputError(f"{path} lists chromosome {', '.join(duplicates)} twice")
    if len({bool(shard.paths) for shard in shards}) > 1:
        raise InputError(f"{path} must give paths for all chromosomes or for none")
    return shards


def write_manifest(path: str, shards: Sequence[Shard]) -> None:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(shards)
    files.write_text(path, buffer.getvalue())


def write_shards(
    tables: GenotypeTables, chromosomes: Sequence[str], output_dir: str
) -> str:
    """Write the sequencing tables as one shard per chromosome and return the manifest path."""
    if not chromosomes or not all(re.fullmatch(r"\w+", name) for name in chromosomes):
        raise InputError(f"shards need plain chromosome names, not {list(chromosomes)}")
    variants, samples = tables
    prefixes = {
        name: f"{files.qualified(output_dir)}/chr{name}" for name in chromosomes
    }
    psam_columns = [name for name in ("iid", "sex", "lab") if name in samples.columns]
    run_concurrently(
        variants.sparkSession,
        lambda: pgen.write_variants(variants, samples.count(), prefixes),
        lambda: pgen.write_samples(samples, psam_columns, list(prefixes.values())),
    )
    shards = [
        Shard(name, *(f"{prefixes[name]}.{ext}" for ext in ENDINGS))
        for name in chromosomes
    ]
    write_manifest(f"{output_dir}/shards.csv", shards)
    return f"{output_dir}/shards.csv"


class ShardSet:
    """Shards whose sidecar files (.pvar and .psam) have been loaded and validated.

    Each shard's sidecar files must match its .pgen header and its chromosome, and all shards must
    list the same samples in the same order. ``accept_loss`` is passed to ``PgenFile``.
    """

    def __init__(
        self, spark: SparkSession, shards: Sequence[Shard], accept_loss: bool = False
    ) -> None:
        self._shards = shards
        self._calls = [pgen.PgenFile(shard.calls, accept_loss) for shard in shards]
        psam_paths = list(dict.fromkeys(shard.psam for shard in shards))
        (variant_lines, n_variants), (self._sample_lines, n_samples) = run_concurrently(
            spark,
            lambda: _read_sidecar_files(
                spark, [shard.pvar for shard in shards], PVAR_COLUMNS
            ),
            lambda: _read_sidecar_files(
                spark, psam_paths, ["IID"], optional=["SEX", "LAB"]
            ),
        )
        self._lines = variant_lines.selectExpr("*", _CHROMOSOME)
        for shard, reader, n_lines in zip(shards, self._calls, n_variants, strict=True):
            n_ids = n_samples[psam_paths.index(shard.psam)]
            if (n_lines, n_ids) != (reader.n_variants, reader.n_samples):
                raise InputError(
                    f"chromosome {shard.chr} lists {n_lines} variants and {n_ids} samples, "
                    f"but its calls are for {reader.n_variants} and {reader.n_samples}"
                )
        self._check_contents(spark)

    def tables(
        self, chromosomes: Collection[str] | None = None, where: str = "true"
    ) -> GenotypeTables:
        """Return ``wgs_variants`` (with packed calls, phase and dosage) and ``wgs_samples``.

        Only variants on ``chromosomes`` that match the ``where`` predicate are decoded.
        """
        readers, lines = self._calls, self._lines
        if chromosomes is not None:
            lines = lines.where(f"chr IN ({sql_string_list(chromosomes)})")

        def read_records(file_no: int, line_numbers: np.ndarray) -> Columns:
            return readers[file_no].read(line_numbers)

        metadata_df = parse_variant_metadata(lines, "file_no", "line_no").where(where)
        samples = self._sample_lines.where("file_no = 0").selectExpr(
            "bigint(IID) AS iid",
            "line_no AS sample_idx",
            "try_cast(SEX AS int) AS sex",
            "nullif(LAB, 'NA') AS lab",
        )
        n_variants = sum(reader.n_variants for reader in readers)
        variants = attach_records(
            metadata_df,
            read_records,
            pgen.RECORD_COLUMNS,
            n_variants,
            readers[0].n_samples,
        )
        return GenotypeTables(variants, samples)

    def _check_contents(self, spark: SparkSession) -> None:
        expected_chr = (
            f"array({sql_string_list(shard.chr for shard in self._shards)})[file_no]"
        )
        sample_checks_df = self._sample_lines.groupBy("line_no").agg(
            *named(differs="min(bigint(IID)) != max(bigint(IID))")
        )
        chr_mismatch, sample_mismatch = run_concurrently(
            spark,
            self._lines.where(f"chr != {expected_chr}").first,
            sample_checks_df.where("differs").first,
        )
        if chr_mismatch:
            raise InputError(
                f"{self._shards[chr_mismatch.file_no].pvar} holds chromosome {chr_mismatch.chr}"
            )
        if sample_mismatch or len({reader.n_samples for reader in self._calls}) > 1:
            raise InputError(
                "the shards do not list the same samples in the same order"
            )


def parse_variant_metadata(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive the ``wgs_variants`` metadata from ``file_no``, ``line_no`` and ``PVAR_COLUMNS``."""
    return lines.selectExpr(
        f"file_no * {1 << 32}L + line_no + 1 AS variant_no",
        _CHROMOSOME,
        "bigint(POS) AS pos",
        "nullif(ID, '.') AS variant_id",
        "REF AS ref_allele",
        "IF(ALT = '.', array(), split(ALT, ',')) AS alt_alleles",
        *passthrough_columns,
    )


def _read_sidecar_files(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> tuple[DataFrame, list[int]]:
    """Parse .pvar or .psam files and return their numbered data rows and per-file row counts."""
    headers = [_read_column_names(path) for path in paths]
    for path, header in zip(paths, headers, strict=True):
        if missing := [name for name in required if name not in header]:
            raise InputError(f"the header of {path} lacks {', '.join(missing)}")

    def build_field_expr(name: str) -> str:
        indices = ", ".join(
            str(header.index(name) if name in header else -1) for header in headers
        )
        return f"get(fields, array({indices})[file_no]) AS {name}"

    numbered_df = split_and_number_lines(
        read_lines(spark, paths).where("NOT startswith(value, '#')")
    )
    field_exprs = map(build_field_expr, [*required, *optional])
    lines = checkpoint(numbered_df.selectExpr("file_no", "line_no", *field_exprs))
    counts = dict(lines.groupBy("file_no").count().collect())
    return lines, [counts.get(file_no, 0) for file_no in range(len(paths))]


def _read_column_names(path: str) -> list[str]:
    with io.TextIOWrapper(files.open_input(path), encoding="utf-8") as lines:
        header = next((line for line in lines if not line.startswith("##")), "")
    return header[1:].split() if header.startswith("#") else []
