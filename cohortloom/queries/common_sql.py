"""Shared common table expressions (CTEs) and helpers for the DuckDB reference SQL."""

import re

IS_AUTOSOME = "chr IN (SELECT n::text FROM range(1, 23) AS numbers(n))"
IS_SEX_GENDER_CONCORDANT = """(t_disp_sex_at_birth = 'Male' AND t_disp_gender = 'Man'
                 OR t_disp_sex_at_birth = 'Female' AND t_disp_gender = 'Woman')"""
# Bit strings index each byte MSB-first, but genotype codes are packed LSB-first.
_LOW_BIT = "(8 * (sample_idx // 4) + 7 - 2 * (sample_idx % 4))::int"
ARRAY_CALL = f"""CASE get_bit(bed_record::bit, {_LOW_BIT})
                      + 2 * get_bit(bed_record::bit, {_LOW_BIT} - 1)
                 WHEN 0 THEN 2 WHEN 2 THEN 1 WHEN 3 THEN 0 END"""
CALL_COUNTS = """count(*) FILTER (x = 0) AS n0, count(*) FILTER (x = 1) AS n1,
                 count(*) FILTER (x = 2) AS n2, count(*) FILTER (x IS NULL) AS n_missing"""


def gap_days(end_ts: str, start_ts: str) -> str:
    return f"floor((epoch_us({end_ts}) - epoch_us({start_ts})) / 86400e6)"


def build_hwe_test_sql(counts_table: str) -> str:
    """Build SQL for the Hardy-Weinberg ``p`` of each distinct (n0, n1, n2) in ``counts_table``."""

    def log_weight(hets: str) -> str:
        return f"""({hets} * ln(2) - lgamma({hets} + 1) - lgamma((rare - {hets}) / 2 + 1)
                    - lgamma(n - (rare + {hets}) / 2 + 1))"""

    return f"""
        SELECT n0, n1, n2,
               sum(exp(weight - top)) FILTER (weight <= observed + ln(1 + 1e-9))
               / sum(exp(weight - top)) AS p
        FROM (SELECT *, {log_weight("hets")} AS weight, {log_weight("n1")} AS observed,
                     max({log_weight("hets")}) OVER (PARTITION BY n0, n1, n2) AS top
              FROM (SELECT *, unnest(range(rare % 2, rare + 1, 2)) AS hets
                    FROM (SELECT DISTINCT n0, n1, n2, n0 + n1 + n2 AS n,
                                 n1 + 2 * least(n0, n2) AS rare
                          FROM {counts_table} WHERE n0 + n1 + n2 > 0)))
        GROUP BY n0, n1, n2"""


def _build_phenotype_sql(name: str) -> str:
    return f"""CASE WHEN person_id IN (SELECT person_id FROM qualifying WHERE phenotype = '{name}')
                    THEN 1 WHEN person_id NOT IN (SELECT person_id FROM severe) THEN 0
               END AS {name}"""


# Listed in dependency order: each CTE may reference those above it.
_SHARED_CTES = {
    "phenotypes": """
        SELECT unnest(['INFLUENZA', 'GROUP_A_STREPTOCOCCAL_INFECTION', 'PANCREATITIS', 'PNEUMONIA'])
               AS phenotype""",
    "records": """
        SELECT 'condition' AS source, person_id, condition_concept_id AS concept_id,
               condition_start_datetime AS ts, age_at_occurrence AS age, loaded_at
        FROM condition_occurrences
        UNION ALL SELECT 'procedure', person_id, procedure_concept_id, procedure_datetime,
                         age_at_occurrence, loaded_at FROM procedure_occurrences
        UNION ALL SELECT 'observation', person_id, observation_concept_id, observation_datetime,
                         NULL, loaded_at FROM observation_occurrences
        UNION ALL SELECT 'visit', person_id, visit_concept_id, visit_start_datetime,
                         NULL, loaded_at FROM visit_occurrences""",
    "members": """
        SELECT set_name, concept_domain AS source, concept_id AS master_concept_id, concept_id
        FROM concept_sets
        UNION SELECT set_name, s.concept_domain, concept_id, descendant
        FROM concept_sets s
        JOIN concept_hierarchy h ON ancestor = concept_id AND h.concept_domain = s.concept_domain
        WHERE s.concept_domain IN ('condition', 'procedure')""",
    "severe": """
        SELECT * FROM records JOIN members USING (source, concept_id)
        WHERE set_name = 'SEVERE' AND person_id IS NOT NULL""",
    "diagnoses": """
        SELECT * FROM records JOIN members USING (source, concept_id)
        JOIN phenotypes ON phenotype = set_name
        WHERE source = 'condition' AND person_id IS NOT NULL""",
    "gaps": f"""
        SELECT person_id, r.phenotype, r.ts, r.age, s.source, s.master_concept_id,
               greatest(r.loaded_at, s.loaded_at) AS known_at,
               abs({gap_days("r.ts", "s.ts")}) AS gap
        FROM diagnoses r JOIN severe s USING (person_id)""",
    "qualifying": "SELECT * FROM gaps WHERE gap < 7",
    "eligible": f"""
        SELECT id AS person_id, year(date_of_birth)::int AS birth_year,
               (t_disp_sex_at_birth = 'Male')::int AS sex_at_birth
        FROM persons WHERE has_ehr_data AND {IS_SEX_GENDER_CONCORDANT}""",
    "cohort": """
        SELECT person_id FROM eligible
        WHERE person_id IN (SELECT research_id FROM ancestry_predictions)""",
    "grouped": """
        SELECT DISTINCT person_id AS iid, upper(ancestry_pred) AS superpopulation
        FROM eligible JOIN ancestry_predictions ON research_id = person_id
        WHERE ancestry_pred IS NOT NULL""",
    "covariates": f"""
        SELECT person_id AS FID, person_id AS IID,
               CASE WHEN person_id IN (SELECT person_id FROM qualifying)
                    THEN (SELECT min(q.age) FROM qualifying q WHERE q.person_id = e.person_id)
                    ELSE 2024 - birth_year END AS AGE,
               e.sex_at_birth AS SEX_AT_BIRTH,
               {_build_phenotype_sql("INFLUENZA")}, {_build_phenotype_sql("GROUP_A_STREPTOCOCCAL_INFECTION")},
               {_build_phenotype_sql("PANCREATITIS")}, {_build_phenotype_sql("PNEUMONIA")},
               upper(ancestry_pred) AS SUPERPOPULATION
        FROM eligible e JOIN ancestry_predictions ON research_id = person_id""",
    "statuses": """
        SELECT DISTINCT IID AS iid, AGE AS age, SEX_AT_BIRTH AS sex,
               SUPERPOPULATION AS superpopulation, phenotype, y
        FROM covariates UNPIVOT INCLUDE NULLS (
            y FOR phenotype IN (INFLUENZA, GROUP_A_STREPTOCOCCAL_INFECTION, PANCREATITIS, PNEUMONIA)
        )""",
    "array_calls": f"""
        SELECT variant_no, chr, iid, sample_idx, {ARRAY_CALL} AS x
        FROM array_variants, array_samples""",
    "cohort_calls": f"SELECT * FROM array_calls WHERE {IS_AUTOSOME} AND iid IN (FROM cohort)",
    "array_counts": f"""
        SELECT variant_no, count(*) FILTER (x = 0) AS n0, count(*) FILTER (x = 1) AS n1,
               count(*) FILTER (x = 2) AS n2, count(iid) - count(x) AS n_missing
        FROM (SELECT variant_no FROM array_variants WHERE {IS_AUTOSOME})
        LEFT JOIN cohort_calls USING (variant_no) GROUP BY variant_no""",
    "array_stats": f"""
        SELECT *, n_missing / nullif(n0 + n1 + n2 + n_missing, 0) AS missing_rate,
               (n1 + 2 * least(n0, n2)) / nullif(2 * (n0 + n1 + n2), 0) AS maf
        FROM array_counts LEFT JOIN ({build_hwe_test_sql("array_counts")}) USING (n0, n1, n2)""",
    "passing_variants": """
        SELECT v.* FROM array_variants v JOIN array_stats USING (variant_no)
        WHERE missing_rate <= 0.02 AND maf >= 0.01 AND p >= 1e-30""",
    "passing_calls": "SELECT * FROM cohort_calls SEMI JOIN passing_variants USING (variant_no)",
    "snvs": f"""
        SELECT variant_no, chr, pos, ref_allele, alt_alleles[1] AS alt_allele, calls,
               concat_ws(':', chr, pos, ref_allele, alt_alleles[1]) AS variant_id
        FROM wgs_variants WHERE {IS_AUTOSOME} AND len(alt_alleles) = 1
         AND length(ref_allele) = 1 AND length(alt_alleles[1]) = 1""",
    "all_snv_calls": """
        SELECT variant_no, iid, sample_idx, x
        FROM (SELECT variant_no, unnest(calls)::int AS x, unnest(range(len(calls))) AS sample_idx
              FROM snvs)
        JOIN wgs_samples USING (sample_idx)""",
    "snv_calls": "SELECT * FROM all_snv_calls WHERE iid IN (FROM cohort)",
}


def build_query(query: str, **ctes: str) -> str:
    """Prepend the CTEs that ``query`` depends on; ``ctes`` extend or override the shared ones."""
    required_ctes, search_text = [], query
    for name, definition in reversed((_SHARED_CTES | ctes).items()):
        if re.search(rf"\b{name}\b", search_text):
            required_ctes.insert(0, f"{name} AS ({definition})")
            search_text += f" {definition}"
    return "WITH " + ",\n".join(required_ctes) + query if required_ctes else query
