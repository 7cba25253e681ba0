"""DuckDB SQL equivalents of the queries in ``records``."""

from cohortloom.queries.common_sql import gap_days, build_query

CONCEPT_SET_MEMBERS = build_query(
    """
    SELECT set_name, source AS concept_domain, master_concept_id, concept_id FROM members"""
)

HIERARCHY_CLOSURE = """
    WITH RECURSIVE chains(concept_domain, ancestor, descendant, hops)
    USING KEY (concept_domain, ancestor, descendant) AS (
        SELECT DISTINCT concept_domain, ancestor, descendant, 1 FROM concept_hierarchy
        UNION ALL
        SELECT DISTINCT c.concept_domain, c.ancestor, h.descendant, c.hops + 1
        FROM chains c
        JOIN concept_hierarchy h
          ON h.concept_domain = c.concept_domain AND h.ancestor = c.descendant
        ANTI JOIN recurring.chains known ON known.concept_domain = c.concept_domain
         AND known.ancestor = c.ancestor AND known.descendant = h.descendant)
    SELECT *, hops = 1 AS listed FROM chains WHERE ancestor != descendant"""

PHENOTYPE_RECORDS = build_query("""
    SELECT DISTINCT person_id, phenotype, master_concept_id, condition_concept_id,
           t_disp_standard_concept_name AS concept_name, age_at_occurrence, condition_start_datetime
    FROM condition_occurrences
    JOIN members ON concept_id = condition_concept_id AND source = 'condition'
    JOIN phenotypes ON phenotype = set_name
    WHERE person_id IS NOT NULL""")

SEVERE_EVENTS = build_query("""
    SELECT DISTINCT person_id, source, ts AS severe_start_datetime FROM severe""")

SEVERE_PERSONS = build_query("""
    SELECT person_id, count(DISTINCT source)::int AS n_sources, count(DISTINCT ts) AS n_times,
           min(ts) AS first_time, max(ts) AS last_time
    FROM severe GROUP BY person_id""")

SEVERE_EPISODES = build_query(
    """
    SELECT person_id, episode_no, min(ts) AS start_time, max(ts) AS end_time,
           count(DISTINCT ts) AS n_times, count(DISTINCT source)::int AS n_sources
    FROM numbered JOIN severe USING (person_id, ts) GROUP BY person_id, episode_no""",
    times="""
        SELECT *, lag(ts) OVER (PARTITION BY person_id ORDER BY ts) AS previous
        FROM (SELECT DISTINCT person_id, ts FROM severe WHERE ts IS NOT NULL)""",
    numbered="""
        SELECT *, sum(if(ts < previous + INTERVAL 7 DAY, 0, 1))
                  OVER (PARTITION BY person_id ORDER BY ts)::int AS episode_no
        FROM times""",
)

SEVERE_CASES = build_query("""
    SELECT person_id, phenotype, min(age) AS min_age, min(ts) AS first_time
    FROM qualifying GROUP BY person_id, phenotype""")

CASE_EVIDENCE = build_query(
    f"""
    SELECT person_id, phenotype, record_time, nearest_severe_time,
           {gap_days("record_time", "nearest_severe_time")}::int AS gap_days,
           n_in_window, n_in_window > 0 AS qualifies
    FROM compared""",
    compared=f"""
        SELECT person_id, phenotype, r.ts AS record_time,
               min(struct_pack(distance := abs(epoch_us(r.ts) - epoch_us(s.ts)), ts := s.ts)).ts
               AS nearest_severe_time,
               count(*) FILTER (abs({gap_days("r.ts", "s.ts")}) < 7) AS n_in_window
        FROM (SELECT DISTINCT person_id, phenotype, ts FROM diagnoses WHERE ts IS NOT NULL) r
        LEFT JOIN (SELECT DISTINCT person_id, ts FROM severe WHERE ts IS NOT NULL) s
        USING (person_id)
        GROUP BY person_id, phenotype, r.ts""",
)

CASE_AGE_CHECK = f"""
    SELECT person_id, phenotype, min_age AS recorded_age,
           (year(first_time) - year(date_of_birth)
            - (strftime(first_time, '%m%d') < strftime(date_of_birth, '%m%d'))::int)::int
           AS implied_age,
           implied_age IS NOT NULL AND (min_age IS NULL OR abs(min_age - implied_age) > 1)
           AS doubtful
    FROM ({SEVERE_CASES}) LEFT JOIN persons ON id = person_id"""

SEVERITY_SOURCE_OVERLAP = build_query("""
    SELECT * EXCLUDE (person_id), count(*) AS n_cases
    FROM (SELECT person_id, phenotype, bool_or(source = 'condition') AS by_condition,
                 bool_or(source = 'procedure') AS by_procedure,
                 bool_or(source = 'observation') AS by_observation,
                 bool_or(source = 'visit') AS by_visit
          FROM qualifying GROUP BY person_id, phenotype)
    GROUP BY ALL""")

SEVERE_CONCEPT_CONTRIBUTION = build_query(
    """
    SELECT concept_domain, concept_id AS master_concept_id, p.phenotype,
           count(person_id) AS n_supported, count(*) FILTER (n_masters = 1) AS n_lost
    FROM (SELECT DISTINCT * FROM concept_sets WHERE set_name = 'SEVERE') CROSS JOIN phenotypes p
    LEFT JOIN support s
      ON source = concept_domain AND s.master_concept_id = concept_id AND s.phenotype = p.phenotype
    GROUP BY concept_domain, concept_id, p.phenotype""",
    support="""
        SELECT *, count(*) OVER (PARTITION BY person_id, phenotype) AS n_masters
        FROM (SELECT DISTINCT person_id, phenotype, source, master_concept_id FROM qualifying)""",
)

PHENOME_WIDE_CASE_COUNTS = build_query(
    """
    SELECT concept_id, count(DISTINCT person_id) AS n_affected,
           count(DISTINCT person_id) FILTER (near) AS n_cases,
           (SELECT count(*) FROM cohort SEMI JOIN severe USING (person_id)) - n_cases AS n_excluded
    FROM (SELECT concept_id, person_id, near FROM judged
          UNION SELECT ancestor, person_id, near FROM judged
          JOIN concept_hierarchy ON descendant = concept_id AND concept_domain = 'condition')
    GROUP BY concept_id""",
    judged=f"""
        SELECT DISTINCT person_id, r.concept_id, abs({gap_days("r.ts", "s.ts")}) < 7 AS near
        FROM records r JOIN cohort USING (person_id) LEFT JOIN severe s USING (person_id)
        WHERE r.source = 'condition' AND r.concept_id IS NOT NULL""",
)

RECORD_VALIDATION = build_query("""
    SELECT source,
           CASE WHEN person_id IS NULL THEN 'no_person' WHEN id IS NULL THEN 'unknown_person'
                WHEN concept_id IS NULL OR concept_id = 0 THEN 'no_concept'
                WHEN ts IS NULL THEN 'no_time'
                WHEN ts::date < date_of_birth::date THEN 'before_birth'
                WHEN ts > loaded_at THEN 'after_load' ELSE 'ok' END AS verdict,
           count(*) AS n_rows, count(DISTINCT (person_id, concept_id, ts)) AS n_distinct,
           count(person_id) FILTER (set_name IS NOT NULL) AS n_severe
    FROM records LEFT JOIN persons ON id = person_id
    LEFT JOIN (SELECT DISTINCT source, concept_id, set_name FROM members WHERE set_name = 'SEVERE')
    USING (source, concept_id)
    GROUP BY source, verdict""")

# The exact counts that ``approx_concept_person_counts`` and ``heavy_record_persons`` estimate.
EXACT_CONCEPT_PERSONS = build_query(
    """
    SELECT source AS concept_domain, owner AS concept_id, count(*) AS n_records,
           count(DISTINCT person_id) AS n_persons
    FROM records JOIN owners USING (source, concept_id) WHERE person_id IS NOT NULL
    GROUP BY source, owner""",
    owners="""
        SELECT source, concept_id, concept_id AS owner FROM records
        UNION SELECT concept_domain, descendant, ancestor FROM concept_hierarchy
        WHERE concept_domain IN ('condition', 'procedure')""",
)

EXACT_PERSON_SHARES = build_query("""
    SELECT source, person_id, count(*) AS n_records,
           sum(count(*)) OVER (PARTITION BY source)::bigint AS n_total
    FROM records WHERE person_id IS NOT NULL GROUP BY source, person_id""")
