"""A non-vectorized reference .pgen reader and the expected output of publishing delivered files."""

import io
from collections import Counter

from cohortloom.queries.common_sql import build_query
from cohortloom.queries.genotypes_sql import ARRAY_SEX_CHROMOSOME_QC, KEPT_SAMPLE_SHEETS
from tests.comparing import sort_rows, run_sql


class ByteReader(io.BytesIO):
    def number(self, width: int) -> int:
        return int.from_bytes(self.read(width), "little")

    def run(self, count: int, bit_width: int) -> list[int]:
        packed = self.number((count * bit_width + 7) // 8)
        return [packed >> bit_width * i & (1 << bit_width) - 1 for i in range(count)]

    def varint(self) -> int:
        byte = self.number(1)
        return byte if byte < 128 else byte - 128 + 128 * self.varint()

    def listed(self, n_samples: int, with_codes: bool) -> dict[int, int]:
        count = self.varint()
        group_starts = [
            self.number((n_samples.bit_length() + 7) // 8) for _ in range(0, count, 64)
        ]
        self.read(max(len(group_starts) - 1, 0))
        codes = self.run(count, 2 * with_codes)
        samples = []
        for i in range(count):
            samples.append(
                samples[-1] + self.varint() if i % 64 else group_starts[i // 64]
            )
        return dict(zip(samples, codes, strict=True))


def read_records(
    content: bytes,
) -> list[tuple[list[int], dict[int, str], dict[int, int]]]:
    """Decode a single-block .pgen file into each variant's calls, phases and dosages by sample."""
    stream = ByteReader(content[3:])
    n_variants, n_samples, layout, _ = (stream.number(width) for width in (4, 4, 1, 8))
    record_types = stream.run(n_variants, 8 if layout & 4 else 4)
    lengths = [stream.number(layout % 4 + 1) for _ in record_types]
    variants, ld_base = [], []
    for record_type, record in zip(
        record_types, (ByteReader(stream.read(size)) for size in lengths), strict=True
    ):
        if (encoding := record_type & 7) == 0:
            calls = record.run(n_samples, 2)
        elif encoding == 1:
            code_pair = record.number(1)
            calls = [
                code_pair // 4 + code_pair % 4 * bit for bit in record.run(n_samples, 1)
            ]
        else:
            calls = list(ld_base) if encoding < 4 else [encoding - 4] * n_samples
        for sample, code in (
            record.listed(n_samples, with_codes=True).items() if encoding else ()
        ):
            calls[sample] = code
        if encoding == 3:
            calls = [(2, 1, 0, 3)[call] for call in calls]
        elif encoding != 2:
            ld_base = calls

        phases, hets = {}, [sample for sample, call in enumerate(calls) if call == 1]
        if record_type & 16:
            partially_phased, *bits = record.run(1 + len(hets), 1)
            if partially_phased:
                hets = [sample for sample, bit in zip(hets, bits, strict=True) if bit]
                bits = record.run(len(hets), 1)
            phases = {
                sample: ("0|1", "1|0")[bit]
                for sample, bit in zip(hets, bits, strict=True)
            }
        dosage_samples = range(n_samples) if record_type & 96 == 64 else []
        if record_type & 96 == 32:
            dosage_samples = record.listed(n_samples, with_codes=False)
        elif record_type & 96 == 96:
            dosage_samples = [
                sample for sample, bit in enumerate(record.run(n_samples, 1)) if bit
            ]
        dosages = {
            sample: value
            for sample in dosage_samples
            if (value := record.number(2)) != 65535
        }
        assert not record.read()
        variants.append((calls, phases, dosages))
    return variants


def read_delivered_variants(
    folder: str, sample_indices: list[int] | None = None
) -> list[tuple]:
    """Return five .pvar fields plus calls, phases and dosages as text, in delivery order."""
    variants = []
    for file in run_sql(folder, "FROM wgs_deliveries ORDER BY file_no").to_pylist():
        lines = [line for line in file["pvar"].decode().splitlines() if line[0] != "#"]
        for line, (calls, *tracks) in zip(
            lines, read_records(file["pgen"]), strict=True
        ):
            index_pairs = list(enumerate(sample_indices or range(len(calls))))
            track_texts = [
                ",".join(f"{new}:{t[old]}" for new, old in index_pairs if old in t)
                for t in tracks
            ]
            calls_text = "".join("012."[calls[old]] for _, old in index_pairs)
            variants.append((*line.split("\t")[:5], calls_text, *track_texts))
    return variants


def expected_publication(folder: str, array_name: str) -> list[tuple]:
    array_query = build_query(f"""
        SELECT 'array_genotypes/{array_name}.qced', row_number() OVER (ORDER BY variant_no), chr,
               pos, coalesce(variant_id, '.'),
               string_agg(coalesce(x::text, '.'), '' ORDER BY sample_idx), NULL AS a, NULL AS b
        FROM array_variants JOIN array_calls USING (variant_no, chr)
        WHERE iid IN (FROM cohort) AND variant_no IN (
            SELECT variant_no FROM passing_variants
            UNION SELECT variant_no FROM ({ARRAY_SEX_CHROMOSOME_QC}) WHERE passes)
        GROUP BY variant_no, chr, pos, variant_id""")
    expected = [tuple(row.values()) for row in run_sql(folder, array_query).to_pylist()]
    sample_rows = run_sql(folder, KEPT_SAMPLE_SHEETS).to_pylist()
    line_counts = Counter()
    sample_indices = sorted(
        row["old_idx"] for row in sample_rows if row["dataset"] == "wgs"
    )
    for chrom, pos, _, ref, alt, *texts in read_delivered_variants(
        folder, sample_indices
    ):
        if len(ref) == len(alt) == 1 and alt != ".":
            line_counts[chrom] += 1
            location = (
                f"imputed_genotypes/chr{chrom}.qced",
                line_counts[chrom],
                chrom,
                int(pos),
            )
            expected.append((*location, f"{chrom}:{pos}:{ref}:{alt}", *texts))
    return sort_rows(expected)
