"""Cohort selection and covariate table construction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import named, upper_case

IS_CONCORDANT = """((t_disp_sex_at_birth = 'Male' AND t_disp_gender = 'Man')
                 OR (t_disp_sex_at_birth = 'Female' AND t_disp_gender = 'Woman'))"""
IS_ELIGIBLE = f"(has_ehr_data AND {IS_CONCORDANT})"
STATUS_NAME = "CASE value WHEN 1 THEN 'case' WHEN 0 THEN 'control' ELSE 'excluded' END"


def eligible_persons(persons: DataFrame, as_of: date) -> DataFrame:
    """Return (person_id, age, sex_at_birth) for persons with EHR data and concordant sex and gender.

    Age is the year of ``as_of`` minus the birth year. Sex is encoded as 1 for male and 0 for female.
    """
    return persons.where(IS_ELIGIBLE).selectExpr(
        "id AS person_id",
        f"{as_of.year} - year(date_of_birth) AS age",
        "IF(t_disp_sex_at_birth = 'Male', 1, 0) AS sex_at_birth",
    )


def ancestry_lines(predictions: DataFrame) -> DataFrame:
    """Return (person_id, superpopulation) for non-null IDs. Labels are upper-cased but not trimmed."""
    return predictions.where("research_id IS NOT NULL").selectExpr(
        "research_id AS person_id", f"{upper_case('ancestry_pred')} AS superpopulation"
    )


def repeated_ids(ancestry: DataFrame) -> DataFrame:
    """Return (person_id, id_lines) for duplicate IDs, which also repeat in the covariate table."""
    return (
        ancestry.groupBy("person_id")
        .agg(*named(id_lines="count(*)"))
        .where("id_lines > 1")
    )


def cohort_persons(eligible: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Return one row per eligible person with at least one ancestry record."""
    return eligible.join(ancestry.select("person_id").distinct(), "person_id")


def cohort_groups(eligible: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Return distinct (person_id, superpopulation) for eligible persons, possibly several each."""
    return ancestry.distinct().join(eligible.select("person_id"), "person_id")


def with_phenotypes(
    persons: DataFrame, outcomes: DataFrame, phenotypes: Sequence[str]
) -> DataFrame:
    """Add a column per phenotype to ``persons``: 1 for a case, 0 for a control, otherwise null.

    Persons with any history of severe illness are excluded from the controls. For cases, ``age`` is
    replaced by the age at the first qualifying record, or null if no qualifying record has an age.
    """
    columns = [
        "IF(is_case, case_age, age) AS age" if name == "age" else name
        for name in persons.columns
    ]
    return persons.join(outcomes, "person_id", "left").selectExpr(
        *columns, *(f"IF(is_severe, {name}, 0) AS {name}" for name in phenotypes)
    )


def build_covariate_table(
    eligible: DataFrame,
    ancestry: DataFrame,
    outcomes: DataFrame,
    phenotypes: Sequence[str],
) -> DataFrame:
    """Return one row per eligible person and ancestry record, formatted for association tools."""
    return with_phenotypes(
        eligible.join(ancestry, "person_id"), outcomes, phenotypes
    ).selectExpr(
        "person_id AS FID",
        "person_id AS IID",
        "age AS AGE",
        "sex_at_birth AS SEX_AT_BIRTH",
        *phenotypes,
        "superpopulation AS SUPERPOPULATION",
    )


def drop_unobserved_phenotypes(
    covariates: DataFrame, phenotypes: Sequence[str]
) -> DataFrame:
    """Drop phenotype columns with no cases from the covariate table."""
    case_counts = covariates.agg(
        *named(**{name: f"count_if({name} = 1)" for name in phenotypes})
    )
    return covariates.drop(
        *(name for name, n in case_counts.first().asDict().items() if n == 0)
    )


def unpivot_phenotypes(
    df: DataFrame, id_columns: Sequence[str], phenotypes: Sequence[str]
) -> DataFrame:
    """Unpivot the phenotype columns to long format: ``id_columns``, ``phenotype`` and ``value``."""
    return df.unpivot(list(id_columns), list(phenotypes), "phenotype", "value")
