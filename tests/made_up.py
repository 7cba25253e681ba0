"""Builders for small test tables. All persons, records and genotypes are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.samples import SampleAxis
from cohortloom.queries import AS_OF
from cohortloom.settings import PHENOTYPES, CaseRule
from cohortloom.sources.schemas import DOMAINS, SCHEMAS, arrow_schema, ddl
from cohortloom.sources.tables import Tables
from cohortloom.study import Study

FLU, STREP, PANCREATITIS, PNEUMONIA, SEPSIS, SHOCK, VENTILATION, ICU_NOTE, ICU_STAY = (
    range(1, 10)
)
CONCEPT_SETS = [
    *(
        (concept_id, "condition", name)
        for concept_id, name in enumerate(PHENOTYPES, start=FLU)
    ),
    (SEPSIS, "condition", "SEVERE"),
    (SHOCK, "condition", "SEVERE"),
    (VENTILATION, "procedure", "SEVERE"),
    (ICU_NOTE, "observation", "SEVERE"),
    (ICU_STAY, "visit", "SEVERE"),
]
NOON = datetime(2021, 3, 27, 12)
LOADED_AT = datetime(2024, 1, 1)
NO_CALL = 3
# The disease-associated WGS variant in the edge-case tables; the next few are in LD with it.
CAUSAL_VARIANT = 2**41 + 3 * 5


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in the schema's column order."""
    records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema(name))


def frame(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(table(name, rows), ddl(SCHEMAS[name]))


def make_person(
    person_id,
    birth_date=datetime(1984, 6, 1),
    sex="Female",
    gender="Woman",
    has_ehr=True,
):
    return person_id, birth_date, sex, gender, has_ehr


def condition(person_id, concept_id, time=NOON, age=37, loaded_at=LOADED_AT):
    return person_id, concept_id, "name", age, time, loaded_at


def visit(person_id, concept_id=ICU_STAY, time=NOON, loaded_at=LOADED_AT):
    return person_id, concept_id, time, loaded_at


def make_study(spark: SparkSession, window_days: int = 7, **rows) -> Study:
    """Build a study from rows, with default concept sets and ancestry; other tables are empty."""
    rows.setdefault("concept_sets", CONCEPT_SETS)
    rows.setdefault(
        "ancestry_predictions", [(p[0], None, "eur") for p in rows.get("persons", [])]
    )
    dataframes = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Study(Tables(spark, dataframes), CaseRule(window_days, AS_OF))


def bed_record(calls, filler: int = 0) -> bytes:
    """Encode calls as a PLINK .bed record, padding the last byte with the ``filler`` code."""
    codes = [{2: 0, NO_CALL: 1, 1: 2, 0: 3}[call] for call in calls] + [filler] * (
        -len(calls) % 4
    )
    groups = (codes[start : start + 4] for start in range(0, len(codes), 4))
    return bytes(sum(code << 2 * i for i, code in enumerate(group)) for group in groups)


def make_array_genotypes(
    spark: SparkSession, calls, loci=None, selection=None
) -> Genotypes:
    """Build genotypes: variant n has ``calls[n]`` at (chr, pos) ``loci[n]``; sample n has iid n."""
    loci = loci or [("1", i) for i in range(len(calls))]
    variants = [
        (i, chromosome, None, 0.0, pos, "A", "G", bed_record(row))
        for i, (row, (chromosome, pos)) in enumerate(zip(calls, loci, strict=True))
    ]
    samples = [(i, i, "0", "0", "0", 1, "-9") for i in range(len(calls[0]))]
    axis = SampleAxis(frame(spark, "array_samples", samples), selection)
    return Genotypes(frame(spark, "array_variants", variants), axis)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        pq.write_table(
            table(name, rows), output_dir / f"{name}.parquet", row_group_size=100
        )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write a full study with nulls, duplicates, cycles, extreme IDs and window-boundary times."""
    random = Random(seed)
    ids = [-5, 0, 2**40, 2**62, *range(1, 237)]
    tables = (
        _generate_person_tables(random, ids)
        | _generate_record_tables(random, ids)
        | _generate_genotype_tables(random, ids, seed)
    )
    for rows in tables.values():
        random.shuffle(rows)
    write_tables(output_dir, tables)


def _generate_person_tables(random: Random, ids: list[int]) -> dict[str, list[tuple]]:
    sex_gender_pairs = [("Male", "Man"), ("Female", "Woman")] * 20
    sex_gender_pairs += [
        ("Male", "Woman"),
        ("male", "Man"),
        ("Female ", "Woman"),
        (None, "Man"),
        ("", None),
    ]
    birth_dates = [datetime(year, 12, 31, 18) for year in range(1935, 2005, 2)] + [
        None,
        NOON,
        LOADED_AT,
    ]
    ehr_flags = [True] * 20 + [False, None]
    persons = [
        (
            pid,
            random.choice(birth_dates),
            *random.choice(sex_gender_pairs),
            random.choice(ehr_flags),
        )
        for pid in ids
    ]
    edge_case_labels = ["EUR", "eur ", "Mid", "mid", None, "", "na", 'é\t"x"\n/y']
    ancestry_rows = [
        (pid, "[0.5]", ("eur", "afr")[pid % 2]) for pid in ids if random.random() < 0.93
    ]
    edge_case_ids = [*ids, 999, None]
    ancestry_rows += [
        (random.choice(edge_case_ids), None, random.choice(edge_case_labels))
        for _ in range(60)
    ]
    persons[4], hot_key_row = make_person(1), (1, None, "afr")
    return {
        "persons": persons,
        "ancestry_predictions": ancestry_rows + ancestry_rows[:9] + [hot_key_row] * 80,
    }


def _generate_record_tables(random: Random, ids: list[int]) -> dict[str, list[tuple]]:
    # Concept 20 is a child of two phenotypes, 21 is also severe, 22 is a grandchild,
    # and 30 to 32 form a cycle.
    edges = [(FLU, 20), (FLU, 20), (PNEUMONIA, 20)]
    edges += [(STREP, 21), (SEPSIS, 21), (SHOCK, 21), (20, 22)]
    edges += [(FLU, FLU), (SEPSIS, SHOCK), (30, 31), (31, 32), (32, 30), (23, 20)]
    edges += [(i, i + 1) for i in range(100, 111)]
    hierarchy = [(*edge, "condition") for edge in edges]
    hierarchy += [(VENTILATION, 22, "procedure"), (FLU, 30, "procedure")]
    hierarchy += [(ICU_NOTE, 22, "observation")]
    extra_sets = [
        (23, "condition", "INFLUENZA"),
        (31, "procedure", "PNEUMONIA"),
        (32, "condition", "X"),
    ]
    tables = {"concept_hierarchy": hierarchy, "concept_sets": CONCEPT_SETS + extra_sets}

    base_times = [NOON] * 6 + [
        datetime(2018, 12, 28),
        datetime(1969, 12, 30),
        datetime(2099, 1, 1),
    ]
    load_times = [
        datetime(2021, 4, 3, 12),
        datetime(2022, 6, 1),
        datetime(2023, 1, 1),
        LOADED_AT,
    ]
    concepts = {
        "condition": [FLU] * 4
        + [STREP, PANCREATITIS, PNEUMONIA, SEPSIS, SHOCK, 20, 21, 23],
        "procedure": [VENTILATION, 22, 31],
        "observation": [ICU_NOTE, 22, SEPSIS],
        "visit": [ICU_STAY, ICU_NOTE, FLU],
    }
    for source, domain in DOMAINS.items():
        rows = []
        for _ in range(1500 if source == "condition" else 200):
            person_id = random.choice([1] * 40 + [None, 999] + ids[:110])
            concept_id = random.choice([*concepts[source], 0, None])
            if random.random() < 0.3:
                person_id = random.choice(ids)
                concept_id = random.choice([FLU, 30, 31, 32, 105, 0])
            offset = timedelta(
                days=random.choice([0, 1, 2, 3, 6, 7, 8, 13, 14, 29, 30, 45]),
                hours=random.choice([0, 0, 0, 5, 12]),
                microseconds=random.choice([-1, 0, 0, 1]),
            )
            event_time = (
                random.choice(base_times) + offset if random.random() < 0.95 else None
            )
            age = random.choice([None, -1, 130, *range(20, 85, 2)])
            name_and_age = [random.choice(["Flu", "flu ", 'é "x"', None]), age]
            extra_fields = name_and_age if source in ("condition", "procedure") else []
            rows.append(
                (
                    person_id,
                    concept_id,
                    *extra_fields,
                    event_time,
                    random.choice(load_times),
                )
            )
        tables[domain.table] = (
            rows + rows[:40] + [(*row[:-1], LOADED_AT) for row in rows[40:60]]
        )
    return tables


def _generate_genotype_tables(
    random: Random, ids: list[int], seed: int
) -> dict[str, list[tuple]]:
    rng = np.random.default_rng(seed)
    all_ids = [*ids, 998]
    allele_freqs = rng.choice([0, 0.003, 0.02, 0.2, 0.3, 0.4, 0.5, 0.9, 1], (260, 2))
    calls = rng.binomial(2, allele_freqs[:, [iid % 2 for iid in all_ids]])
    calls[5] = rng.binomial(2, np.where(np.arange(len(all_ids)) < 110, 0.8, 0.2))
    for i in [*range(6, 12), *range(13, 260, 3)]:
        calls[i] = np.where(rng.random(len(all_ids)) < 0.9, calls[i - 1], calls[i])
    calls[20] = 1
    calls[:, 31] = calls[:, 32] = calls[:, 30]
    chromosomes = (
        ["1"] * 100 + ["2"] * 70 + ["22"] * 60 + ["X", "X", "X", "Y", "MT", "0"] * 4
    )
    chromosomes += ["01", "1 ", "chr1"] * 2
    positions = np.cumsum(rng.choice([0, 1, 12_500, 25_000, 50_000], 260)).tolist()
    positions[40:60] = [positions[40]] * 20

    def simulate_observed_calls(sample_ids: list[int]) -> list[list[int]]:
        observed = calls[:, [all_ids.index(iid) for iid in sample_ids]]
        missing_rates = rng.choice([0, 0, 0, 0, 0.005, 0.01, 0.02, 0.3, 1], (260, 1))
        missing_rates[5:12] = 0.005
        observed[rng.random(observed.shape) < missing_rates] = NO_CALL
        observed[:, 0] = NO_CALL
        return observed.tolist()

    array_ids = random.sample(all_ids, 229)
    wgs_ids = random.sample(all_ids, 210)
    array_alleles = ["GA"] * 4 + ["AG", "CT", "TC", "AT", "ID", "0A", "ga", "AA"]
    wgs_alleles = [("A", ["G"])] * 12 + [
        ("a", ["g"]),
        ("A", ["T"]),
        ("A", ["*"]),
        ("A", ["A"]),
    ]
    wgs_alleles += [("A", []), ("A", ["G", "T"]), ("AT", ["A"]), ("C", ["<DEL>"])]
    array_variants, wgs_variants = [], []
    sites = zip(
        chromosomes,
        positions,
        simulate_observed_calls(array_ids),
        simulate_observed_calls(wgs_ids),
        strict=True,
    )
    for i, (chromosome, pos, array_calls, wgs_calls) in enumerate(sites):
        name = random.choice([None, "probe 1", f"v{i}"])
        record = bed_record(array_calls, filler=i % 4)
        alleles = random.choice(array_alleles)
        array_variants.append(
            (i**7 - 9, chromosome, name, i / 1e4, pos, *alleles, record)
        )
        nullable_calls = [None if call == NO_CALL else call for call in wgs_calls]
        ref_alts = wgs_alleles[0] if i < 12 else random.choice(wgs_alleles)
        wgs_variants.append(
            (2**41 + 3 * i, chromosome, pos, name, *ref_alts, nullable_calls)
        )
    for variants in (array_variants, wgs_variants):
        duplicates = variants[5:9] * 3 + variants[18:30]
        variants += [
            (2**61 + i, *duplicate[1:]) for i, duplicate in enumerate(duplicates)
        ]
    return {
        "array_samples": [
            (iid, idx, "F", "0", "7", idx % 3, "-9")
            for idx, iid in enumerate(array_ids)
        ],
        "wgs_samples": [
            (iid, idx, idx % 3 or None, (None, "lab")[idx % 2])
            for idx, iid in enumerate(wgs_ids)
        ],
        "array_variants": array_variants,
        "wgs_variants": wgs_variants,
    }
