"""DuckDB reference SQL for the ``genotypes`` queries."""

from cohortloom.queries.common_sql import (
    IS_AUTOSOME,
    CALL_COUNTS,
    build_hwe_test_sql,
    build_query,
)
from cohortloom.queries.structure_sql import KINSHIP_PAIRS

KEPT_SAMPLE_SHEETS = build_query("""
    SELECT dataset, iid, iid AS fid, sample_idx AS old_idx,
           row_number() OVER (PARTITION BY dataset ORDER BY sample_idx) - 1 AS new_idx,
           father, mother, sex, pheno
    FROM (SELECT 'array' AS dataset, * FROM array_samples
          UNION ALL BY NAME SELECT 'wgs' AS dataset, * FROM wgs_samples)
    WHERE iid IN (FROM cohort)""")

ARRAY_VARIANT_STATS = build_query("""
    SELECT variant_no, n0, n1, n2, n_missing, missing_rate,
           (n1 + 2 * n2) / nullif(2 * (n0 + n1 + n2), 0) AS allele1_freq, maf,
           if(p < 1e-300, 1e-300, p) AS hwe_p
    FROM array_stats""")

ARRAY_THRESHOLD_SWEEP = build_query(
    """
    SELECT max_missing, min_maf, hwe_exponent, count(*) FILTER (fate = 1) AS lost_missing,
           count(*) FILTER (fate = 2) AS lost_maf, count(*) FILTER (fate = 3) AS lost_hwe,
           count(*) FILTER (fate = 4) AS n_kept
    FROM fates GROUP BY ALL""",
    fates="""
        SELECT *, CASE WHEN variant_no IS NULL THEN 0
                       WHEN n0 + n1 + n2 = 0 OR missing_rate > max_missing THEN 1
                       WHEN maf < min_maf THEN 2 WHEN p < pow(10, hwe_exponent) THEN 3
                       ELSE 4 END AS fate
        FROM (SELECT unnest([1e-2, 2e-2, 5e-2]) AS max_missing)
        CROSS JOIN (SELECT unnest([5e-3, 1e-2, 5e-2]) AS min_maf)
        CROSS JOIN (SELECT unnest([-6, -15, -30]) AS hwe_exponent)
        LEFT JOIN array_stats ON true""",
)

ARRAY_SEX_CHROMOSOME_QC = build_query(
    """
    SELECT variant_no, chr, n_samples, n_missing, n_haploid_het,
           n_missing / nullif(n_samples, 0) AS missing_rate,
           least(counted, called - counted) / nullif(called, 0) AS maf,
           if(p < 1e-300, 1e-300, p) AS hwe_p,
           CASE WHEN maf IS NULL OR missing_rate > 0.02 THEN 'missing' WHEN maf < 0.01 THEN 'maf'
                WHEN hwe_p < 1e-30 THEN 'hwe' END AS failed_on,
           failed_on IS NULL AS passes
    FROM counts LEFT JOIN tests USING (n0, n1, n2)""",
    carried="""
        SELECT variant_no, x, CASE chr WHEN 'X' THEN if(sex = 1, 1, 2)
                                       WHEN 'Y' THEN if(sex = 1, 1, 0)
                                       WHEN 'MT' THEN 1 ELSE 2 END AS copies
        FROM array_calls JOIN array_samples USING (iid) WHERE iid IN (FROM cohort)""",
    counts=f"""
        SELECT variant_no, chr, count(*) FILTER (copies > 0) AS n_samples,
               count(*) FILTER (copies = 1 AND x = 1) AS n_haploid_het,
               count(*) FILTER (copies > 0 AND x IS NULL) + n_haploid_het AS n_missing,
               sum(x * copies / 2) FILTER (copies = 2 OR x != 1) AS counted,
               sum(copies) FILTER (x IN (0, 2) OR copies = 2 AND x = 1) AS called,
               count(*) FILTER (copies = 2 AND x = 0) AS n0,
               count(*) FILTER (copies = 2 AND x = 1) AS n1,
               count(*) FILTER (copies = 2 AND x = 2) AS n2
        FROM array_variants LEFT JOIN carried USING (variant_no) WHERE NOT {IS_AUTOSOME}
        GROUP BY variant_no, chr""",
    tests=build_hwe_test_sql("counts"),
)

GROUP_HARDY_WEINBERG = build_query(
    """
    SELECT variant_no, superpopulation, n0, n1, n2, greatest(p, 1e-300) AS hwe_p
    FROM counts JOIN tests USING (n0, n1, n2)""",
    counts=f"""
        SELECT variant_no, superpopulation, {CALL_COUNTS}
        FROM cohort_calls JOIN grouped USING (iid) GROUP BY ALL""",
    tests=build_hwe_test_sql("counts"),
)

DIFFERENTIAL_MISSINGNESS = build_query(
    """
    SELECT variant_no, a AS cases_missing, b AS cases_called, c AS controls_missing,
           d AS controls_called,
           (a + b + c + d) * pow(a * d - b * c, 2)
           / nullif((a + b)::double * (c + d) * (a + c) * (b + d), 0) AS chi2
    FROM cells""",
    cells=f"""
        SELECT variant_no, count(*) FILTER (y = 1 AND x IS NULL) AS a, count(x) FILTER (y = 1) AS b,
               count(*) FILTER (y = 0 AND x IS NULL) AS c, count(x) FILTER (y = 0) AS d
        FROM array_calls LEFT JOIN (SELECT DISTINCT IID, INFLUENZA AS y FROM covariates) USING (iid)
        WHERE {IS_AUTOSOME} GROUP BY variant_no""",
)

ARRAY_SAMPLE_STATS = build_query(f"""
    SELECT iid, count(x) AS n_called, count(variant_no) - count(x) AS n_missing,
           count(*) FILTER (x = 1) AS n_het,
           n_missing / nullif(count(variant_no), 0) AS missing_rate,
           coalesce(sum(2 * f * (1 - f)) FILTER (x IS NOT NULL), 0) AS expected_het,
           n_het / nullif(expected_het, 0) AS het_ratio
    FROM array_samples
    LEFT JOIN (SELECT *, avg(x) OVER (PARTITION BY variant_no) / 2 AS f
               FROM array_calls WHERE {IS_AUTOSOME}) USING (iid)
    GROUP BY iid""")

GENETIC_SEX_CHECK = build_query("""
    SELECT iid, count(x) AS n_called, count(*) FILTER (x = 1) AS n_het,
           CASE WHEN n_called = 0 THEN NULL WHEN n_het < n_called / 10 THEN 'Male'
                ELSE 'Female' END AS genetic_sex,
           min(t_disp_sex_at_birth) AS recorded_sex,
           coalesce(genetic_sex != recorded_sex, false) AS mismatch
    FROM array_samples LEFT JOIN (FROM array_calls WHERE chr = 'X') USING (iid)
    LEFT JOIN (FROM persons WHERE t_disp_sex_at_birth IN ('Male', 'Female')) ON id = iid
    GROUP BY iid""")

WGS_FILTER_REPORT = build_query(
    """
    SELECT chr, outcome, outcome IN ('transition', 'transversion', 'other_code') AS kept,
           count(*) AS n_variants, count(DISTINCT pos) AS n_positions
    FROM judged GROUP BY chr, outcome""",
    judged=f"""
        SELECT chr, pos, upper(ref_allele) AS r, upper(alt_alleles[1]) AS a,
               CASE WHEN NOT {IS_AUTOSOME} THEN 'other_chromosome'
                    WHEN len(alt_alleles) = 0 THEN 'no_alternate'
                    WHEN len(alt_alleles) > 1 THEN 'multiallelic'
                    WHEN length(r) != 1 OR length(a) != 1 THEN 'not_single_base'
                    WHEN list_sort([r, a]) IN (['A', 'G'], ['C', 'T']) THEN 'transition'
                    WHEN r != a AND contains('ACGT', r) AND contains('ACGT', a) THEN 'transversion'
                    ELSE 'other_code' END AS outcome
        FROM wgs_variants""",
)

WGS_DUPLICATE_IDS = build_query(
    """
    SELECT variant_id, count(*) AS n_copies,
           first(variant_no ORDER BY n_missing, variant_no) AS best_variant_no,
           (SELECT count(*) FROM conflicts c WHERE c.variant_id = v.variant_id) AS n_conflicts
    FROM (SELECT variant_id, variant_no, count(iid) - count(x) AS n_missing
          FROM snvs LEFT JOIN snv_calls USING (variant_no) GROUP BY ALL) v
    GROUP BY variant_id HAVING count(*) > 1""",
    conflicts="""
        SELECT variant_id FROM snvs JOIN snv_calls USING (variant_no)
        GROUP BY variant_id, iid HAVING min(x) != max(x)""",
)

WGS_SAMPLE_STATS = build_query(
    """
    SELECT iid, count(variant_no) - count(x) AS n_missing, count(*) FILTER (x = 1) AS n_het,
           count(*) FILTER (x = 2) AS n_hom_alt,
           count(*) FILTER (x = 1 AND copies = 1) AS n_singletons,
           count(*) FILTER (x > 0 AND change IN ('AG', 'GA', 'CT', 'TC')) AS n_transitions
    FROM wgs_samples LEFT JOIN described USING (iid) WHERE iid IN (FROM cohort) GROUP BY iid""",
    described="""
        SELECT variant_no, iid, x, upper(ref_allele || alt_allele) AS change,
               sum(x) OVER (PARTITION BY variant_no) AS copies
        FROM snv_calls JOIN snvs USING (variant_no)""",
)

GROUP_ALLELE_FREQUENCIES = build_query("""
    SELECT variant_no, superpopulation, count(x) AS n_called, sum(x)::bigint AS alt_copies,
           least(sum(x), sum(2 - x)) / (2 * count(x)) AS maf
    FROM snv_calls JOIN grouped USING (iid) GROUP BY variant_no, superpopulation
    HAVING maf >= 0.005""")

RARE_VARIANT_CARRIERS = build_query("""
    SELECT variant_no, iid, x AS dosage, alt_copies FROM snv_calls
    JOIN (SELECT variant_no, sum(x)::bigint AS alt_copies FROM snv_calls GROUP BY variant_no
          HAVING sum(x) / (2 * count(x)) < 0.005) USING (variant_no)
    WHERE x > 0""")

ARRAY_WGS_SITE_ALIGNMENT = build_query(
    """
    SELECT array_variant_no, wgs_variant_no,
           CASE WHEN other[r] = a THEN 'ambiguous' WHEN a1 = a AND a2 = r THEN 'same'
                WHEN a1 = r AND a2 = a THEN 'swapped'
                WHEN other[a1] = a AND other[a2] = r THEN 'flipped'
                WHEN other[a1] = r AND other[a2] = a THEN 'flipped_swapped'
                ELSE 'mismatch' END AS relation
    FROM pairs""",
    pairs="""
        SELECT v.variant_no AS array_variant_no, w.variant_no AS wgs_variant_no,
               upper(allele1) AS a1, upper(allele2) AS a2, upper(ref_allele) AS r,
               upper(alt_allele) AS a, MAP {'A': 'T', 'T': 'A', 'C': 'G', 'G': 'C'} AS other
        FROM array_variants v JOIN snvs w USING (chr, pos)""",
)

ARRAY_WGS_CONCORDANCE = build_query(
    """
    SELECT iid, count(differs) AS n_compared, count(*) FILTER (differs) AS n_discordant,
           n_discordant / nullif(n_compared, 0) AS discordance
    FROM array_samples JOIN wgs_samples USING (iid) LEFT JOIN compared USING (iid) GROUP BY iid""",
    pairs="""
        SELECT v.variant_no AS array_no, w.variant_no AS wgs_no,
               allele1 = alt_allele AND allele2 = ref_allele AS same
        FROM array_variants v JOIN snvs w USING (chr, pos)
        WHERE same OR allele1 = ref_allele AND allele2 = alt_allele""",
    compared="""
        SELECT a.iid, if(same, a.x, 2 - a.x) != w.x AS differs
        FROM pairs JOIN array_calls a ON a.variant_no = array_no
        LEFT JOIN all_snv_calls w ON w.variant_no = wgs_no AND w.iid = a.iid""",
)

SAMPLE_EXCLUSIONS = build_query(
    """
    SELECT * EXCLUDE (fault, original),
           coalesce(fault, if(original IS NULL, 'ok', 'duplicate')) AS verdict,
           if(fault IS NULL, original, NULL) AS duplicate_of
    FROM screened LEFT JOIN originals USING (iid)""",
    screened=f"""
        SELECT iid, iid IN (SELECT iid FROM array_samples) AS in_array,
               iid IN (SELECT iid FROM wgs_samples) AS in_wgs, missing_rate, discordance,
               CASE WHEN missing_rate > 0.1 THEN 'missing_calls' WHEN mismatch THEN 'sex_mismatch'
                    WHEN discordance > 0.1 THEN 'mixed_up' END AS fault
        FROM (SELECT iid FROM array_samples UNION SELECT iid FROM wgs_samples)
        LEFT JOIN ({ARRAY_SAMPLE_STATS}) USING (iid) LEFT JOIN ({GENETIC_SEX_CHECK}) USING (iid)
        LEFT JOIN ({ARRAY_WGS_CONCORDANCE}) USING (iid)
        WHERE iid IN (FROM cohort)""",
    originals=f"""
        SELECT iid_b AS iid, min(iid_a) AS original FROM ({KINSHIP_PAIRS})
        WHERE kinship >= 0.354 AND iid_a IN (SELECT iid FROM screened WHERE fault IS NULL)
        GROUP BY iid_b""",
)

# Exact per-variant metrics whose percentiles ``approx_variant_quantiles`` estimates.
VARIANT_METRICS = build_query(f"""
    SELECT dataset, avg((x IS NULL)::int) AS missing_rate,
           least(sum(x), sum(2 - x)) / (2 * count(x)) AS maf
    FROM (SELECT 'array' AS dataset, variant_no, x FROM cohort_calls
          UNION ALL SELECT 'wgs', variant_no, calls[sample_idx + 1] FROM wgs_variants, wgs_samples
          WHERE {IS_AUTOSOME} AND iid IN (FROM cohort))
    GROUP BY dataset, variant_no HAVING count(x) > 0""")
