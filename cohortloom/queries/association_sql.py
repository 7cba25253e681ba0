"""DuckDB reference SQL for the ``association`` queries that can be expressed in SQL."""

from cohortloom.queries.common_sql import build_query

# DuckDB has no erf(), so use a power series near zero and a continued fraction elsewhere.
_CHI2_P_VALUE = """
    CASE WHEN chi2 < 8
         THEN 1 - exp(-chi2 / 2)
              * list_sum([pow(chi2 / 2, k + 0.5) / gamma(k + 1.5) FOR k IN range(60)])
         ELSE sqrt(2 / pi()) * exp(-chi2 / 2)
              / list_reduce(range(200, 0, -1)::double[], lambda rest, k: sqrt(chi2) + k / rest)
    END"""

TREND_ASSOCIATION = build_query(
    f"""
    SELECT *, greatest({_CHI2_P_VALUE}, 1e-300) AS p FROM tests""",
    strata="""
        SELECT variant_no, phenotype, count(*) AS n, sum(x) AS copies,
               sum(x * y) - sum(x) * sum(y) / n AS sxy, sum(x * x) - pow(sum(x), 2) / n AS sxx,
               sum(y * y) - pow(sum(y), 2) / n AS syy
        FROM snv_calls JOIN statuses USING (iid)
        WHERE superpopulation != 'MID' AND x IS NOT NULL AND y IS NOT NULL
        GROUP BY variant_no, phenotype, superpopulation""",
    tests="""
        SELECT variant_no, phenotype, n_samples, if(u * u / v < 1e-12, 0, u * u / v) AS chi2
        FROM (SELECT variant_no, phenotype, sum(n)::bigint AS n_samples, sum(copies) AS alt,
                     sum(sxy) AS u, sum(sxx * syy / (n - 1)) FILTER (n > 1) AS v
              FROM strata GROUP BY variant_no, phenotype)
        WHERE v > 0 AND least(alt, 2 * n_samples - alt) / (2 * n_samples) >= 0.005""",
)

_STRATUM_SUMS = """count(*) AS n, sum(x * y) - sum(x) * sum(y) / n AS sxy,
                   sum(x * x) - pow(sum(x), 2) / n AS sxx, sum(y) - pow(sum(y), 2) / n AS syy"""
_POOLED_SUMS = """sum(n)::bigint AS n_samples, sum(sxy) AS u,
                  sum(sxx * syy / (n - 1)) FILTER (n > 1) AS v,
                  if(u * u / v < 1e-12, 0, u * u / v) AS chi2"""

RARE_VARIANT_BURDEN = build_query(
    f"""
    SELECT chr, region_start, phenotype, n_variants, n_samples, case_carriers, control_carriers,
           chi2, greatest({_CHI2_P_VALUE}, 1e-300) AS p
    FROM tests WHERE v > 0""",
    rare="""
        SELECT variant_no, chr, floor(pos / 50000)::bigint * 50000 AS region_start
        FROM snv_calls JOIN snvs USING (variant_no) GROUP BY ALL
        HAVING sum(x) > 0 AND sum(x) / (2 * count(x)) < 0.005""",
    burdens="""
        SELECT chr, region_start, iid, count(*) AS n_variants, coalesce(sum(x), 0) AS x
        FROM snv_calls JOIN rare USING (variant_no) GROUP BY ALL""",
    strata=f"""
        SELECT chr, region_start, phenotype, n_variants, {_STRATUM_SUMS},
               count(*) FILTER (x > 0 AND y = 1) AS ill, count(*) FILTER (x > 0 AND y = 0) AS well
        FROM burdens JOIN statuses USING (iid) WHERE superpopulation != 'MID' AND y IS NOT NULL
        GROUP BY chr, region_start, phenotype, n_variants, superpopulation""",
    tests=f"""
        SELECT chr, region_start, phenotype, n_variants, {_POOLED_SUMS},
               sum(ill)::bigint AS case_carriers, sum(well)::bigint AS control_carriers
        FROM strata GROUP BY chr, region_start, phenotype, n_variants""",
)

# Reference for ``lead_phenome_scan``. Requires a ``leads`` table, as SQL cannot pick lead variants.
PHENOME_SCAN_OF_LEADS = build_query(
    f"""
    SELECT variant_no, concept_id, n_samples, n_affected, if(chi2 = 0, 0, u / v) AS effect, chi2,
           greatest({_CHI2_P_VALUE}, 1e-300) AS p
    FROM tests WHERE v > 0""",
    had="""
        SELECT person_id AS iid, condition_concept_id AS concept_id, 1 AS has
        FROM condition_occurrences WHERE condition_concept_id IS NOT NULL
        UNION SELECT person_id, ancestor, 1 FROM condition_occurrences
        JOIN concept_hierarchy ON descendant = condition_concept_id AND concept_domain = 'condition'
        """,
    strata=f"""
        SELECT variant_no, concept_id, sum(y) AS ill, {_STRATUM_SUMS}
        FROM (SELECT *, coalesce(has, 0) AS y
              FROM snv_calls SEMI JOIN leads USING (variant_no) JOIN grouped USING (iid)
              CROSS JOIN (SELECT DISTINCT concept_id FROM had) LEFT JOIN had USING (iid, concept_id)
              WHERE superpopulation != 'MID' AND x IS NOT NULL)
        GROUP BY variant_no, concept_id, superpopulation""",
    tests=f"""
        SELECT variant_no, concept_id, sum(ill)::bigint AS n_affected, {_POOLED_SUMS}
        FROM strata GROUP BY variant_no, concept_id""",
)
