"""Design tables, pooled sample selection and case-control matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import SettingsError
from cohortloom.functions.expressions import named
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.cohort import unpivot_phenotypes
from cohortloom.operators.numbering import add_row_number_by_bucket
from cohortloom.session import checkpoint
from cohortloom.settings import AnalysisSettings

INTERACTION_SEPARATOR = "_x_"

_STRATUM_COLUMNS = ["superpopulation", "sex_at_birth", "birth_decade"]
_MATCHING_BUCKETS = 256


def build_design_table(covariates: DataFrame, analysis: AnalysisSettings) -> DataFrame:
    """Return FID, IID, group, phenotype and covariates per person and group, dropping rows with nulls."""
    factors = {term: term.split(INTERACTION_SEPARATOR) for term in analysis.covariates}
    required_columns = [analysis.group_by, analysis.phenotype]
    required_columns += [name for names in factors.values() for name in names]
    required_columns = list(dict.fromkeys(required_columns))
    if missing_columns := [
        name for name in required_columns if name not in covariates.columns
    ]:
        raise SettingsError(
            f"the covariate table has no column {', '.join(missing_columns)}; it has {covariates.columns}"
        )
    terms = [
        (
            term
            if len(names) == 1
            else " * ".join(f"bigint({name})" for name in names) + f" AS {term}"
        )
        for term, names in factors.items()
    ]
    return (
        covariates.select("FID", "IID", *required_columns)
        .where(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))
        .distinct()
        .selectExpr("FID", "IID", analysis.group_by, analysis.phenotype, *terms)
    )


def filter_pooled_groups(df: DataFrame, analysis: AnalysisSettings) -> DataFrame:
    """Keep rows whose ``superpopulation`` is non-null and not excluded from pooled results."""
    group = F.col("superpopulation")
    return df.where(group.isNotNull() & ~group.isin(*analysis.excluded_groups))


def deduplicate_ancestry(ancestry: DataFrame) -> DataFrame:
    """Keep one superpopulation per person: the first non-null value in code point order."""
    return (
        ancestry.where("superpopulation IS NOT NULL")
        .groupBy("person_id")
        .agg(*named(superpopulation="min(superpopulation)"))
    )


def select_pooled_samples(
    persons: DataFrame,
    ancestry: DataFrame,
    phenotypes: Sequence[str],
    analysis: AnalysisSettings,
) -> DataFrame:
    """Return the cases and controls in the pooled analysis, with one row per person and phenotype."""
    pooled = persons.join(
        deduplicate_ancestry(filter_pooled_groups(ancestry, analysis)), "person_id"
    )
    return (
        unpivot_phenotypes(pooled, ["person_id", "superpopulation"], phenotypes)
        .where("value IS NOT NULL")
        .selectExpr(
            "phenotype", "person_id AS iid", "superpopulation", "value = 1 AS is_case"
        )
    )


def build_matching_strata(
    persons: DataFrame, ancestry: DataFrame, enrolled: DataFrame, phenotype: str
) -> DataFrame:
    """Assign cases and controls to strata, taking birth dates from the ``enrolled`` persons table."""
    birth_decades = enrolled.where("date_of_birth IS NOT NULL").selectExpr(
        "id AS person_id", "int(floor(year(date_of_birth) / 10) * 10) AS birth_decade"
    )
    return (
        persons.where(f"{phenotype} IS NOT NULL")
        .join(deduplicate_ancestry(ancestry), "person_id")
        .join(birth_decades, "person_id")
        .selectExpr("person_id", *_STRATUM_COLUMNS, f"{phenotype} = 1 AS is_case")
    )


def match_controls(strata: DataFrame, controls_per_case: int = 4) -> DataFrame:
    """Assign up to ``controls_per_case`` controls to each case, round-robin within each stratum.

    Cases and controls are ordered by a hash of their ID, which is deterministic and independent of
    enrolment order. The hash also splits large strata into buckets that are numbered separately.
    """
    strata = checkpoint(strata)
    bucket_expr = f"pmod(xxhash64(person_id), {_MATCHING_BUCKETS})"
    ranked = add_row_number_by_bucket(
        strata, "place", bucket_expr, ["person_id"], [*_STRATUM_COLUMNS, "is_case"]
    )
    case_counts = strata.groupBy(*_STRATUM_COLUMNS).agg(
        *named(stratum_cases="count_if(is_case)")
    )
    cases = ranked.where("is_case").selectExpr(
        *_STRATUM_COLUMNS, "place AS turn", "person_id AS case_id"
    )
    # Surplus controls use their own row number as the join key, which matches no case and avoids skew.
    join_key_expr = (
        f"IF(place < {controls_per_case} * stratum_cases, place % stratum_cases, place)"
    )
    return (
        ranked.where("NOT is_case")
        .join(broadcast_if_small(case_counts), _STRATUM_COLUMNS)
        .selectExpr(
            "person_id AS control_id",
            *_STRATUM_COLUMNS,
            "stratum_cases",
            f"{join_key_expr} AS turn",
        )
        .join(cases, [*_STRATUM_COLUMNS, "turn"], "left")
        .select("control_id", *_STRATUM_COLUMNS, "stratum_cases", "case_id")
    )
