"""DuckDB SQL equivalents of the final output tables of the jobs in ``streams``."""

from cohortloom.queries.cohort_sql import GROUP_CASE_COUNTS
from cohortloom.queries.common_sql import build_query
from cohortloom.queries.records_sql import SEVERE_CASES, SEVERE_EVENTS

STREAM_SEVERE_EVENTS = SEVERE_EVENTS

STREAM_SEVERE_CASES = SEVERE_CASES

STREAM_COHORT_COUNTS = f"""
    SELECT phenotype, superpopulation, n_cases, n_excluded, n_controls
    FROM ({GROUP_CASE_COUNTS}) WHERE superpopulation IS NOT NULL"""

STREAM_WEEKLY_PHENOTYPE_COUNTS = build_query("""
    SELECT phenotype, date_trunc('week', ts)::date AS week_start, count(*) AS n_records,
           count(DISTINCT person_id) AS n_persons,
           count(*) FILTER (loaded_at > ts + INTERVAL 7 DAY) AS n_late
    FROM records JOIN (SELECT DISTINCT source, concept_id, phenotype FROM diagnoses)
    USING (source, concept_id)
    WHERE person_id IS NOT NULL AND ts <= loaded_at GROUP BY phenotype, week_start""")

STREAM_WGS_QC = build_query("""
    SELECT v.chr, count(*) AS n_read, count(s.variant_no) AS n_published,
           coalesce(sum(missing), 0)::bigint AS n_missing,
           coalesce(sum(copies), 0)::bigint AS alt_copies
    FROM wgs_variants v LEFT JOIN snvs s USING (variant_no)
    LEFT JOIN (SELECT variant_no, count(*) - count(x) AS missing, sum(x) AS copies
               FROM snv_calls GROUP BY variant_no) USING (variant_no)
    GROUP BY v.chr""")
