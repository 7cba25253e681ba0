"""Default concept sets for the study, used when no ``concept_sets`` table is provided."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.settings import SEVERE
from cohortloom.sources.schemas import SCHEMAS, ddl

# Top-level OMOP standard concept IDs, keyed by set name and domain.
DEFAULT_CONCEPT_SETS = {
    ("INFLUENZA", "condition"): (4266367,),
    ("GROUP_A_STREPTOCOCCAL_INFECTION", "condition"): (4120302,),
    ("PANCREATITIS", "condition"): (4192640,),
    ("PNEUMONIA", "condition"): (255848,),
    # Airway and breathing support, life support, circulatory support, renal replacement.
    (SEVERE, "procedure"): (
        4145647,
        40487536,
        4013354,
        4230167,
        44783799,
        4052536,
        4302920,
        4060257,
        4337306,
        37018292,
    ),
    # Sepsis, forms of shock and acute respiratory failure.
    (SEVERE, "condition"): (132797, 196236, 201965, 319049, 198571),
    # Intensive care, recorded as an observation or as a visit type.
    (SEVERE, "observation"): (4148981, 4046295),
    (SEVERE, "visit"): (32037,),
}


def default_concept_sets(spark: SparkSession) -> DataFrame:
    rows = [
        (concept_id, domain, set_name)
        for (set_name, domain), concept_ids in DEFAULT_CONCEPT_SETS.items()
        for concept_id in concept_ids
    ]
    return spark.createDataFrame(rows, ddl(SCHEMAS["concept_sets"]))
