"""DuckDB reference SQL for the ``cohort`` queries."""

from cohortloom.queries.common_sql import IS_SEX_GENDER_CONCORDANT, build_query

ELIGIBLE_PERSONS = build_query("""
    SELECT person_id, 2024 - birth_year AS age, sex_at_birth FROM eligible""")

COVARIATE_TABLE = build_query("""
    SELECT * FROM covariates""")

_EARLIER_COVARIATES = build_query(
    """
    SELECT DISTINCT * EXCLUDE (SUPERPOPULATION) FROM covariates""",
    severe="""
        SELECT * FROM records JOIN members USING (source, concept_id)
        WHERE set_name = 'SEVERE' AND person_id IS NOT NULL AND loaded_at < '2023-01-01'""",
    qualifying="SELECT * FROM gaps WHERE gap < 7 AND known_at < '2023-01-01'",
)

COVARIATE_REFRESH_MERGE = f"""
    SELECT n.*, [n.AGE, n.INFLUENZA, n.GROUP_A_STREPTOCOCCAL_INFECTION, n.PANCREATITIS, n.PNEUMONIA]
           IS DISTINCT FROM
           [o.AGE, o.INFLUENZA, o.GROUP_A_STREPTOCOCCAL_INFECTION, o.PANCREATITIS, o.PNEUMONIA]
           AS changed
    FROM ({COVARIATE_TABLE}) n JOIN ({_EARLIER_COVARIATES}) o USING (IID)"""

PHENOTYPE_STATUS_HISTORY = build_query(
    """
    SELECT person_id, phenotype, 'control' AS status, NULL::timestamp AS valid_from,
           severe_from AS valid_to FROM onsets
    UNION ALL SELECT person_id, phenotype, 'excluded', severe_from, case_from FROM onsets
    WHERE severe_from < coalesce(case_from, 'infinity')
    UNION ALL SELECT person_id, phenotype, 'case', case_from, NULL FROM onsets
    WHERE case_from IS NOT NULL""",
    onsets="""
        SELECT * FROM cohort CROSS JOIN phenotypes
        LEFT JOIN (SELECT person_id, min(loaded_at) AS severe_from FROM severe GROUP BY ALL)
        USING (person_id)
        LEFT JOIN (SELECT person_id, phenotype, min(known_at) AS case_from
                   FROM qualifying GROUP BY ALL)
        USING (person_id, phenotype)""",
)

SAMPLE_LINKAGE_REPORT = build_query(
    """
    SELECT *, count(*) AS n_ids FROM linked GROUP BY ALL""",
    ids="""
        SELECT id FROM persons UNION SELECT research_id FROM ancestry_predictions
        UNION SELECT iid FROM array_samples UNION SELECT iid FROM wgs_samples""",
    linked="""
        SELECT id IN (SELECT id FROM persons) AS in_persons,
               id IN (SELECT person_id FROM eligible) AS eligible,
               (SELECT CASE WHEN count(*) = 0 THEN 'none' WHEN count(*) = 1 THEN 'single'
                            WHEN count(DISTINCT [upper(ancestry_pred)]) = 1 THEN 'repeated'
                            ELSE 'conflicting' END
                FROM ancestry_predictions WHERE research_id = id) AS ancestry,
               id IN (SELECT iid FROM array_samples) AS in_array,
               id IN (SELECT iid FROM wgs_samples) AS in_wgs
        FROM ids WHERE id IS NOT NULL""",
)

COHORT_ATTRITION = build_query(
    """
    SELECT step, criterion, count(*) FILTER (last_step >= step) AS n_persons,
           count(*) FILTER (last_step = step - 1) AS n_lost,
           count(*) FILTER (last_step >= step AND is_case) AS n_cases
    FROM (VALUES (1, 'all'), (2, 'ehr'), (3, 'concordant'), (4, 'ancestry'), (5, 'array'),
                 (6, 'wgs')) AS steps(step, criterion)
    LEFT JOIN progress ON true GROUP BY step, criterion""",
    progress=f"""
        SELECT id IN (SELECT person_id FROM qualifying) AS is_case,
               CASE WHEN has_ehr_data IS NOT TRUE THEN 1 WHEN {IS_SEX_GENDER_CONCORDANT} IS NOT TRUE THEN 2
                    WHEN id NOT IN (FROM cohort) THEN 3
                    WHEN id NOT IN (SELECT iid FROM array_samples) THEN 4
                    WHEN id NOT IN (SELECT iid FROM wgs_samples) THEN 5 ELSE 6 END AS last_step
        FROM persons""",
)

COHORT_CHARACTERISTICS = build_query(
    """
    SELECT phenotype, CASE y WHEN 1 THEN 'case' WHEN 0 THEN 'control' ELSE 'excluded' END AS status,
           count(*) AS n_persons, count(*) FILTER (sex = 1) AS n_male, count(age) AS n_with_age,
           avg(age) AS mean_age, stddev_samp(age) AS sd_age, median(age::double) AS median_age
    FROM (SELECT DISTINCT * EXCLUDE (superpopulation) FROM statuses) GROUP BY phenotype, status"""
)

GROUP_CASE_COUNTS = build_query("""
    SELECT phenotype, superpopulation, count(*) FILTER (y = 1) AS n_cases,
           count(*) FILTER (y = 0) AS n_controls, count(*) FILTER (y IS NULL) AS n_excluded
    FROM statuses GROUP BY phenotype, superpopulation""")

WINDOW_SENSITIVITY = build_query(
    """
    SELECT phenotype, days_threshold, count(*) FILTER (gap < days_threshold) AS n_cases,
           (SELECT count(*) FROM cohort SEMI JOIN severe USING (person_id)) - n_cases AS n_excluded,
           (SELECT count(*) FROM cohort ANTI JOIN severe USING (person_id)) AS n_controls
    FROM phenotypes CROSS JOIN (SELECT unnest([1, 3, 7, 14, 30]) AS days_threshold)
    LEFT JOIN closest USING (phenotype) GROUP BY phenotype, days_threshold""",
    closest="""
        SELECT phenotype, min(gap) AS gap FROM gaps JOIN cohort USING (person_id)
        GROUP BY phenotype, person_id""",
)

_STATUS_NAMES = """
    SELECT DISTINCT iid, phenotype, coalesce(['control', 'case'][y + 1], 'excluded') AS status
    FROM statuses"""

_RECURSIVE_MEMBERS = """
    WITH RECURSIVE below(set_name, source, master_concept_id, concept_id) AS (
        SELECT set_name, concept_domain, concept_id, concept_id FROM concept_sets
        UNION SELECT set_name, source, master_concept_id, descendant
        FROM below JOIN concept_hierarchy ON ancestor = concept_id AND concept_domain = source
        WHERE source IN ('condition', 'procedure'))
    FROM below"""

HIERARCHY_SENSITIVITY = f"""
    SELECT phenotype, a.status AS status_before, b.status AS status_after, count(*) AS n_persons
    FROM ({build_query(_STATUS_NAMES)}) a
    JOIN ({build_query(_STATUS_NAMES, members=_RECURSIVE_MEMBERS)}) b USING (iid, phenotype)
    GROUP BY ALL"""

PHENOTYPE_OVERLAP = build_query(
    """
    SELECT a.phenotype AS phenotype_a, b.phenotype AS phenotype_b, len(a.ids) AS n_a,
           len(b.ids) AS n_b, len(list_intersect(a.ids, b.ids)) AS n_both,
           n_both / nullif(n_a + n_b - n_both, 0) AS jaccard
    FROM cases a JOIN cases b ON a.phenotype < b.phenotype""",
    cases="""
        SELECT phenotype, list_distinct(list(person_id)) AS ids
        FROM phenotypes LEFT JOIN (FROM qualifying JOIN cohort USING (person_id)) USING (phenotype)
        GROUP BY phenotype""",
)

COMORBIDITY_ENRICHMENT = build_query(
    """
    SELECT phenotype, concept_id, count(*) FILTER (y = 1) AS cases_with,
           n_cases - cases_with AS cases_without, count(*) FILTER (y = 0) AS controls_with,
           n_controls - controls_with AS controls_without,
           (cases_with + 0.5::double) * (controls_without + 0.5::double)
           / ((cases_without + 0.5::double) * (controls_with + 0.5::double)) AS odds_ratio
    FROM compared
    JOIN (SELECT DISTINCT person_id AS iid, condition_concept_id AS concept_id
          FROM condition_occurrences WHERE condition_concept_id IS NOT NULL) USING (iid)
    GROUP BY phenotype, concept_id, n_cases, n_controls""",
    compared="""
        SELECT *, sum(y) OVER (PARTITION BY phenotype)::bigint AS n_cases,
               sum(1 - y) OVER (PARTITION BY phenotype)::bigint AS n_controls
        FROM (SELECT DISTINCT iid, phenotype, y FROM statuses WHERE y IS NOT NULL)""",
)

ANALYSIS_DESIGN_TABLE = build_query("""
    SELECT DISTINCT FID, IID, SUPERPOPULATION, INFLUENZA, AGE, SEX_AT_BIRTH,
           AGE::bigint * AGE AS AGE_x_AGE, AGE::bigint * SEX_AT_BIRTH AS AGE_x_SEX_AT_BIRTH
    FROM covariates
    WHERE INFLUENZA IS NOT NULL AND AGE IS NOT NULL AND SUPERPOPULATION IS NOT NULL""")

POOLED_ANALYSIS_SAMPLES = build_query(
    """
    SELECT phenotype, iid, min(superpopulation) AS superpopulation, y = 1 AS is_case
    FROM statuses WHERE superpopulation != 'MID' AND y IS NOT NULL GROUP BY phenotype, iid, y"""
)

# Candidate cases and controls for ``matched_controls``, which may pair any within a stratum.
MATCHING_STRATA = build_query("""
    SELECT iid, y, min(superpopulation) AS superpopulation, sex_at_birth,
           birth_year // 10 * 10 AS birth_decade
    FROM statuses JOIN eligible ON person_id = iid
    WHERE phenotype = 'INFLUENZA' AND y IS NOT NULL
      AND superpopulation IS NOT NULL AND birth_year IS NOT NULL
    GROUP BY ALL""")
