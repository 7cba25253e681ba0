"""Tests for array QC edge cases and the packed, compressed and long genotype formats."""

import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.functions.batches import map_partitions
from cohortloom.functions.call_columns import format_calls
from cohortloom.functions.calls import BLOCK_CALLS
from cohortloom.functions.tracks import TRACKS
from cohortloom.operators.array_qc import filter_array, non_autosomal_qc, variant_stats
from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.long_form import from_long, to_long
from cohortloom.plans.imports import import_array, import_shards
from cohortloom.plans.inventory import decode_variants_to_text
from cohortloom.queries.publishing import delivered_shard_merge
from cohortloom.session import small_variant_batches
from cohortloom.settings import QcThresholds
from cohortloom.sources import bed, pgen, shards
from cohortloom.sources.records_by_line import GenotypeTables, attach_records
from cohortloom.sources.tables import Tables
from tests.comparing import assert_same_table, sort_rows, collect_sorted_rows
from tests.made_up import NO_CALL, make_array_genotypes, bed_record
from tests.plain_pgen import read_delivered_variants


def test_qc_thresholds_are_inclusive(spark):
    common_variant = [0] * 49 + [1] * 42 + [2] * 9
    test_cases = [
        ([NO_CALL] * 2 + common_variant[2:], True),
        ([NO_CALL] * 3 + common_variant[3:], False),
        ([1] * 2 + [0] * 98, True),
        ([1] * 2 + [2] * 98, True),
        ([1] * 1 + [0] * 99, False),
        ([0] * 50 + [2] * 50, True),
        ([NO_CALL] * 100, False),
    ]
    genotypes = make_array_genotypes(spark, [calls for calls, _ in test_cases])

    def get_passing_variants(thresholds: QcThresholds) -> list[int]:
        return [
            row[0]
            for row in collect_sorted_rows(filter_array(genotypes, thresholds).counts())
        ]

    assert get_passing_variants(QcThresholds()) == [
        i for i, (_, passes) in enumerate(test_cases) if passes
    ]
    assert get_passing_variants(QcThresholds(1, 0, 1e-29)) == [0, 1, 2, 3, 4]


def test_invalid_record_length_fails_job(spark):
    with pytest.raises(PythonException, match="does not fit 4 samples"):
        make_array_genotypes(spark, [[0] * 4, [0] * 5]).counts().collect()


def test_long_format_preserves_calls(study):
    array = study.array()
    calls = to_long(array, ["variant_no"])
    count_exprs = [f"count_if(dosage = {call}) AS n{call}" for call in range(3)]
    sql_counts = calls.groupBy("variant_no").agg(*map(F.expr, count_exprs))
    assert_same_table(sql_counts, array.counts().drop("n_missing"))
    repacked = from_long(calls.union(calls), array.axis.sheet, ["variant_no"])
    assert_same_table(
        variant_stats(Genotypes(repacked, array.axis)), variant_stats(array)
    )


@pytest.fixture
def small_splits(with_setting, many_partitions):
    """Force multiple input splits and partitions, even for tiny files."""
    with_setting("spark.sql.files.maxPartitionBytes", "1500")


def test_array_fileset_matches_expected_bytes_and_round_trips(
    study, tmp_path, small_splits
):
    tables = GenotypeTables(
        study.tables["array_variants"], study.tables["array_samples"]
    )
    output_dir = tmp_path / "with space+plus"
    bed.write_fileset(tables, f"{output_dir}/arrays")

    variants = collect_sorted_rows(tables.variants)
    samples = sorted(collect_sorted_rows(tables.samples), key=lambda row: row[1])
    assert {path.name for path in output_dir.iterdir()} == {
        "arrays.bed",
        "arrays.bim",
        "arrays.fam",
    }
    records = b"".join(variant[-1] for variant in variants)
    assert (output_dir / "arrays.bed").read_bytes() == b"\x6c\x1b\x01" + records
    expected_fam = [
        f"{fid}\t{iid}\t{father_id}\t{mother_id}\t{sex}\t{phenotype}"
        for iid, _, fid, father_id, mother_id, sex, phenotype in samples
    ]
    assert (output_dir / "arrays.fam").read_text().splitlines() == expected_fam

    import_array(study.spark, f"{output_dir}/arrays", str(tmp_path))
    imported = Tables.in_folder(study.spark, str(tmp_path))
    renumbered = [
        (variant_no, *variant[1:])
        for variant_no, variant in enumerate(variants, start=1)
    ]
    assert collect_sorted_rows(imported["array_variants"]) == renumbered
    assert_same_table(imported["array_samples"], tables.samples)


@pytest.fixture
def tiny_fileset(tmp_path) -> Path:
    (tmp_path / "a.bim").write_text("1 .  0 10 A G\n")
    (tmp_path / "a.fam").write_text("0 7 0 0 NA -9\n0 8 0 0 2 -9\n")
    (tmp_path / "a.bed").write_bytes(bed.MAGIC + bed_record([2, 1]))
    return tmp_path / "a"


def test_reads_space_delimited_bim_and_fam_files(spark, tiny_fileset):
    variants, samples = bed.read_fileset(spark, str(tiny_fileset))
    assert collect_sorted_rows(variants) == [
        (1, "1", None, 0.0, 10, "A", "G", bed_record([2, 1]))
    ]
    assert collect_sorted_rows(samples.select("iid", "sample_idx", "sex")) == [
        (7, 0, 0),
        (8, 1, 2),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"\x6c\x1b\x00\x00", "does not start like"),
        (bed.MAGIC + b"\0\0", "has 5 bytes"),
    ],
)
def test_rejects_corrupt_or_missing_bed_fileset(
    spark, tiny_fileset, content, complaint
):
    # The corruption is synthetic.
    tiny_fileset.with_suffix(".bed").write_bytes(content)
    with pytest.raises(InputError, match=complaint):
        bed.read_fileset(spark, str(tiny_fileset))
    with pytest.raises(InputError, match="lacks .*other.bim"):
        bed.read_fileset(spark, str(tiny_fileset.with_name("other")))


def test_shard_round_trip_preserves_data_and_order(
    study, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(pgen, "BLOCK_VARIANTS", 16)
    tables = GenotypeTables(study.tables["wgs_variants"], study.tables["wgs_samples"])
    manifest = shards.write_shards(
        tables, ["1", "2", "3", "22"], str(tmp_path / "delivered")
    )
    import_shards(study.spark, manifest, str(tmp_path))
    imported = Tables.in_folder(study.spark, str(tmp_path))
    n_samples = tables.samples.count()

    def collect_decoded_rows(variants, column: str) -> list[tuple]:
        return [
            row[1:]
            for row in collect_sorted_rows(
                variants.withColumn(column, format_calls(column, n_samples))
            )
        ]

    exported_variants = tables.variants.where("chr IN ('1', '2', '22')")
    expected = sorted(
        collect_decoded_rows(exported_variants, "calls"),
        key=lambda variant: int(variant[0]),
    )
    assert (
        collect_decoded_rows(imported["wgs_variants"].drop(*TRACKS), "bed_record")
        == expected
    )
    assert_same_table(imported["wgs_samples"], tables.samples)
    assert (tmp_path / "wgs_variants.parquet" / "shard=22").is_dir()


def test_decodes_all_pgen_record_types_from_any_start_index(spark, tmp_path):
    # Ten synthetic samples, hand-encoded according to the PGEN specification.
    records = [
        (0, "e4 1b 05", [0, 1, 2, 3, 3, 2, 1, 0, 1, 1]),
        (2, "01 09 02", [0, 1, 2, 3, 3, 2, 1, 0, 1, 2]),
        (3, "02 00 01 03", [1, 1, 0, 2, 3, 0, 1, 2, 1, 1]),
        (1, "05 0f 02 01 04 03", [2, 2, 2, 2, 3, 1, 1, 1, 1, 2]),
        (4, "00", [0] * 10),
        (5, "", [0] * 10),
        (2, "01 02 01", [0, 0, 1] + [0] * 7),
        (6 | 8, "02 01 0d 07 ff ff", [2, 1, 2, 2, 2, 2, 2, 2, 3, 2]),
        (7, "01 00 00", [0] + [3] * 9),
    ]
    payloads = [bytes.fromhex(payload) for _, payload, _ in records]
    record_types = [record_type for record_type, _, _ in records] + [0]
    index = bytes(
        a | b << 4 for a, b in zip(record_types[::2], record_types[1::2], strict=True)
    )
    index += bytes(map(len, payloads))
    header = b"\x6c\x1b\x10" + struct.pack(
        "<IIBQ", len(records), 10, 0x40, 20 + len(index)
    )
    (tmp_path / "a.pgen").write_bytes(header + index + b"".join(payloads))

    lossy_reader = pgen.PgenFile(str(tmp_path / "a.pgen"), accept_loss=True)
    for start in range(len(records)):
        decoded = lossy_reader.read(np.arange(start, len(records)))[
            "bed_record"
        ].to_pylist()
        assert decoded == [bed_record(expected) for *_, expected in records[start:]]
    strict_reader = pgen.PgenFile(str(tmp_path / "a.pgen"))
    assert len(strict_reader.read(np.array([2, 6, 8]))["bed_record"]) == 3
    with pytest.raises(
        InputError, match="at least 1 records hold further alternate alleles"
    ):
        strict_reader.read(np.array([6, 7]))


def test_decodes_all_phase_and_dosage_encodings():
    # Four synthetic samples with calls 1, 0, 1 and 1, hand-encoded.
    records = [
        (16, "51 0a", "0:1|0,2:0|1,3:1|0", ""),
        (16 | 32, "51 0d 02 02 01 02 0040 0080", "2:0|1,3:1|0", "1:16384,3:32768"),
        (64, "51 0100 ffff 0000 ffff", "", "0:1,2:0"),
        (2 | 96, "00 04 0700", "", "2:7"),
    ]
    payloads = [bytes.fromhex(payload) for _, payload, *_ in records]
    index = bytes(record_type for record_type, *_ in records) + bytes(
        map(len, payloads)
    )
    content = (
        b"\x6c\x1b\x10"
        + struct.pack("<IIBQ", 4, 4, 0x44, 28)
        + index
        + b"".join(payloads)
    )
    decoded = pgen.PgenFile("by hand", content=content).read(np.arange(4))
    text_columns = [
        track.text(track.matrix(decoded[name], 4)) for name, track in TRACKS.items()
    ]
    assert list(zip(*(column.to_pylist() for column in text_columns))) == [
        record[2:] for record in records
    ]


def test_shard_merge_preserves_order_phase_and_dosage(spark, given_folder):
    expected, n_lines = [], Counter()
    for chromosome, pos, variant_id, *rest in read_delivered_variants(given_folder):
        n_lines[chromosome] += 1
        expected.append(
            (
                n_lines[chromosome],
                chromosome,
                int(pos),
                variant_id.strip(".") or None,
                *rest,
            )
        )
    assert any(row[-1] for row in expected) and any(row[-2] for row in expected)
    assert collect_sorted_rows(delivered_shard_merge(spark, given_folder)) == sort_rows(
        expected
    )


def test_non_autosomal_qc_accounts_for_sample_ploidy(spark):
    sex_df = spark.createDataFrame(
        list(enumerate([1, 1, 1, 2, 2])), "iid long, sex int"
    )
    calls = [
        [2, 0, 0, 1, 0],
        [1, 2, 0, 0, 0],
        [2, 0, 0, NO_CALL, 1],
        [0, 0, 0, 0, 0],
        [1] * 5,
    ]
    loci = [(chromosome, 0) for chromosome in ("X", "X", "Y", "MT", "0")]
    genotypes = make_array_genotypes(spark, calls, loci, sex_df)
    report = non_autosomal_qc(genotypes, QcThresholds(0, 0.01, 0.2))
    assert [row[2:-1] for row in collect_sorted_rows(report)] == [
        (5, 0, 0, 0.0, 2 / 7, 1.0, None),
        (5, 1, 1, 0.2, 1 / 6, 1.0, "missing"),
        (3, 0, 0, 0.0, 1 / 3, None, None),
        (5, 0, 0, 0.0, 0.0, None, "maf"),
        (5, 0, 0, 0.0, 0.5, pytest.approx(32 / 252), "hwe"),
    ]


def write_plain_shard(
    output_dir: Path, chromosome: str, ids=(7, 8), n_lines: int = 1
) -> shards.Shard:
    """Write a one-variant, two-sample shard in unindexed mode, with a flags byte before the record."""
    pgen_path, pvar_path, psam_path = (
        output_dir / f"{chromosome}.{extension}" for extension in shards.ENDINGS
    )
    pgen_path.write_bytes(
        b"\x6c\x1b\x02" + struct.pack("<IIB", 1, 2, 0xC0) + b"\x00" + b"\x0d"
    )
    line = f"chr{chromosome}\tG,T\tA\t.\t10\tPASS\n"
    pvar_path.write_text("##note\n#CHROM\tALT\tREF\tID\tPOS\tFILTER\n" + line * n_lines)
    psam_path.write_text("#FID\tIID\n" + "".join(f"0\t{iid}\n" for iid in ids))
    return shards.Shard(chromosome, str(pgen_path), str(pvar_path), str(psam_path))


def test_parses_sidecar_files_by_header_and_skips_unselected_shards(spark, tmp_path):
    selected_shard = write_plain_shard(tmp_path, "5")
    skipped_shard = write_plain_shard(tmp_path, "6")
    shard_set = shards.ShardSet(spark, [selected_shard, skipped_shard])
    Path(skipped_shard.calls).write_bytes(b"")
    variants, samples = shard_set.tables(["5"])
    record = bed_record([1, NO_CALL])
    assert collect_sorted_rows(variants) == [
        (1, "5", 10, None, "A", ["G", "T"], record, None, None)
    ]
    assert collect_sorted_rows(samples) == [(7, 0, None, None), (8, 1, None, None)]


@pytest.mark.parametrize(
    ("flaw", "complaint"),
    [
        ({"n_lines": 2}, "chromosome 2 lists 2 variants"),
        ({"ids": (7, 8, 9)}, "and 3 samples"),
        ({"ids": (8, 7)}, "same samples in the same order"),
    ],
)
def test_rejects_shards_with_inconsistent_metadata(spark, tmp_path, flaw, complaint):
    input_shards = [
        write_plain_shard(tmp_path, "1"),
        write_plain_shard(tmp_path, "2", **flaw),
    ]
    with pytest.raises(InputError, match=complaint):
        shards.ShardSet(spark, input_shards)


def test_rejects_shard_with_mismatched_chromosome(spark, tmp_path):
    with pytest.raises(InputError, match="holds chromosome 2"):
        shards.ShardSet(spark, [write_plain_shard(tmp_path, "2")._replace(chr="1")])


def test_rejects_manifest_with_duplicate_chromosome_or_missing_file(spark, tmp_path):
    shard = write_plain_shard(tmp_path, "1")
    manifest = str(tmp_path / "shards.csv")
    invalid_manifests = {
        "chromosome 1 twice": [shard, shard],
        "lacks .*gone.pvar": [shard._replace(pvar=str(tmp_path / "gone.pvar"))],
        "three paths": [shard._replace(psam="")],
        "no shards": [],
    }
    for error_pattern, entries in invalid_manifests.items():
        shards.write_manifest(manifest, entries)
        with pytest.raises(InputError, match=error_pattern):
            shards.read_manifest(manifest)


def test_large_file_is_decoded_in_bounded_blocks(spark):
    n_variants, n_samples = 40_000, 1 << 14
    lines = spark.range(n_variants).selectExpr("id", "0 AS file_no", "id AS line_no")

    def read_records(file_no, line_numbers):
        return {
            "number": line_numbers,
            "at_once": len(line_numbers),
            "phase": None,
            "dosage": None,
        }

    column_types = {
        "number": "bigint",
        "at_once": "int",
        "phase": "binary",
        "dosage": "binary",
    }
    result = attach_records(lines, read_records, column_types, n_variants, n_samples)
    n_matched, max_block_size = result.selectExpr(
        "count_if(id = number)", "max(at_once)"
    ).first()
    assert n_matched == n_variants
    assert 4 * max_block_size * n_samples <= BLOCK_CALLS


def test_decoded_text_is_streamed_in_blocks(spark, monkeypatch):
    n_variants, n_samples = 400, 1 << 13

    class MemoryReportingTrack(type(TRACKS["dosage"])):
        def text(self, values):
            return pa.array([f"{pa.total_allocated_bytes():>100000}"] * len(values))

    monkeypatch.setitem(TRACKS, "dosage", MemoryReportingTrack(*TRACKS["dosage"]))
    variants = spark.range(n_variants, numPartitions=1).selectExpr(
        f"unhex(repeat('ff', {n_samples // 4})) AS bed_record", "binary(NULL) AS dosage"
    )
    decoded_df = decode_variants_to_text(
        GenotypeTables(variants, spark.range(n_samples))
    )
    calls, allocated_bytes = zip(
        *decoded_df.selectExpr("calls", "bigint(trim(dosages))").collect(), strict=True
    )
    assert calls == ("0" * n_samples,) * n_variants
    assert max(allocated_bytes) - min(allocated_bytes) < n_variants * 100_000 / 2


def test_wide_rows_use_small_arrow_batches_unless_size_is_configured(
    spark, with_setting
):
    def get_batch_sizes():
        wide_df = spark.range(10, numPartitions=1).selectExpr(
            f"repeat(string(id), {1 << 20}) AS data"
        )
        sizes = map_partitions(
            wide_df, lambda batches: ({"n": len(batch)} for batch in batches), "n int"
        )
        return [row.n for row in sizes.collect()]

    with small_variant_batches(spark):
        assert get_batch_sizes() == [2] * 5
    assert get_batch_sizes() == [10]
    with_setting("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    with small_variant_batches(spark):
        assert get_batch_sizes() == [10]
