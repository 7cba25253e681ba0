"""Input table schemas and DataFrame schema validation."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.errors import InputError
from cohortloom.functions.tracks import track_columns


class Domain(NamedTuple):
    """The table, concept ID column and timestamp column of a health record domain."""

    table: str
    concept: str
    time: str


DOMAINS = {
    "condition": Domain(
        "condition_occurrences", "condition_concept_id", "condition_start_datetime"
    ),
    "procedure": Domain(
        "procedure_occurrences", "procedure_concept_id", "procedure_datetime"
    ),
    "observation": Domain(
        "observation_occurrences", "observation_concept_id", "observation_datetime"
    ),
    "visit": Domain("visit_occurrences", "visit_concept_id", "visit_start_datetime"),
}


def _record_columns(domain: Domain, **further: str) -> dict[str, str]:
    return {
        "person_id": "bigint",
        domain.concept: "bigint",
        **further,
        domain.time: "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    }


_NAME_AND_AGE = {"t_disp_standard_concept_name": "string", "age_at_occurrence": "int"}

SCHEMAS: dict[str, dict[str, str]] = {
    "persons": {
        "id": "bigint",
        "date_of_birth": "timestamp_ntz",
        "t_disp_sex_at_birth": "string",
        "t_disp_gender": "string",
        "has_ehr_data": "boolean",
    },
    "condition_occurrences": _record_columns(DOMAINS["condition"], **_NAME_AND_AGE),
    "procedure_occurrences": _record_columns(DOMAINS["procedure"], **_NAME_AND_AGE),
    "observation_occurrences": _record_columns(DOMAINS["observation"]),
    "visit_occurrences": _record_columns(DOMAINS["visit"]),
    "concept_hierarchy": {
        "ancestor": "bigint",
        "descendant": "bigint",
        "concept_domain": "string",
    },
    "condition_hierarchy": {"ancestor": "bigint", "descendant": "bigint"},
    "procedure_hierarchy": {"ancestor": "bigint", "descendant": "bigint"},
    "concept_sets": {
        "concept_id": "bigint",
        "concept_domain": "string",
        "set_name": "string",
    },
    "ancestry_predictions": {
        "research_id": "bigint",
        "probabilities": "string",
        "ancestry_pred": "string",
    },
    "array_samples": {
        "iid": "bigint",
        "sample_idx": "bigint",
        "fid": "string",
        "father": "string",
        "mother": "string",
        "sex": "int",
        "pheno": "string",
    },
    "wgs_samples": {
        "iid": "bigint",
        "sample_idx": "bigint",
        "sex": "int",
        "lab": "string",
    },
    "array_variants": {
        "variant_no": "bigint",
        "chr": "string",
        "variant_id": "string",
        "cm": "double",
        "pos": "bigint",
        "allele1": "string",
        "allele2": "string",
        "bed_record": "binary",
    },
    "wgs_variants": {
        "variant_no": "bigint",
        "chr": "string",
        "pos": "bigint",
        "variant_id": "string",
        "ref_allele": "string",
        "alt_alleles": "array<string>",
        "calls": "array<tinyint>",
    },
    "wgs_deliveries": {"file_no": "bigint", "pgen": "binary", "pvar": "binary"},
}

# Columns that most jobs do not need; a job that needs one calls ``require_columns``.
OPTIONAL_COLUMNS = {"loaded_at", "probabilities", "lab"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<tinyint>": pa.list_(pa.int8()),
}
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_CASTABLE_TYPES = {
    "bigint": _INTEGER_TYPES,
    "int": _INTEGER_TYPES | {"float", "double"},
    "double": _INTEGER_TYPES | {"float"},
    "string": _INTEGER_TYPES,
    "timestamp_ntz": {"date"},
    "array<tinyint>": {f"array<{dtype}>" for dtype in _INTEGER_TYPES},
}


def ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def arrow_schema(table: str) -> pa.Schema:
    return pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise an ``InputError`` listing any columns in ``names`` that are missing from ``df``."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in present]:
        raise InputError(
            f"{source_name} lacks the column(s) {', '.join(missing)}; it has {df.columns}"
        )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the schema of ``table``, or raise an ``InputError``.

    Column names are matched case-insensitively. Timezone-aware timestamps become ``timestamp_ntz``
    in UTC, regardless of the session time zone. Sequencing calls may be packed as ``bed_record``
    and may include ``phase`` and ``dosage``.
    """
    expected_types = dict(SCHEMAS[table])
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if "calls" in expected_types:
        expected_types |= dict.fromkeys(track_columns(list(actual_types)), "binary")
    if "calls" in expected_types and "bed_record" in actual_types:
        del expected_types["calls"]
        expected_types["bed_record"] = "binary"
    require_columns(
        df, (name for name in expected_types if name not in OPTIONAL_COLUMNS), table
    )
    return df.selectExpr(
        *(
            f"{_build_cast_expr(table, name, actual_types[name], dtype)} AS {name}"
            for name, dtype in expected_types.items()
            if name in actual_types
        )
    )


def _build_cast_expr(
    table: str, name: str, actual_type: str, expected_type: str
) -> str:
    if actual_type == expected_type:
        return name
    if (actual_type, expected_type) == ("timestamp", "timestamp_ntz"):
        return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({name}) * INTERVAL '0.000001' SECOND"
    if actual_type in _CASTABLE_TYPES.get(expected_type, ()):
        return f"CAST({name} AS {expected_type})"
    raise InputError(
        f"{table}.{name} has type {actual_type}, but {expected_type} is needed"
    )
