"""DuckDB SQL equivalents of the queries in ``publishing``."""

from cohortloom.queries.common_sql import IS_AUTOSOME, build_query

_CALLS_TEXT = "string_agg(coalesce(x::text, '.'), '' ORDER BY sample_idx)"

ARRAY_QC = build_query(f"""
    SELECT variant_no, chr, variant_id, pos, allele1, allele2, {_CALLS_TEXT} AS calls
    FROM passing_variants JOIN passing_calls USING (variant_no, chr) GROUP BY ALL""")

WGS_QC = build_query(f"""
    SELECT variant_no, chr, pos, variant_id, ref_allele, alt_allele, coalesce(kept, '') AS calls
    FROM snvs LEFT JOIN (SELECT variant_no, {_CALLS_TEXT} AS kept FROM snv_calls GROUP BY ALL)
    USING (variant_no)""")

ARRAY_FILESET_EXPORT = build_query(
    """
    SELECT variant_no, row_number() OVER (ORDER BY variant_no) AS line_no,
           string_agg(printf('%02X', byte), '' ORDER BY byte_no) AS bed_hex
    FROM bytes GROUP BY variant_no""",
    bytes="""
        SELECT variant_no, place // 4 AS byte_no,
               bit_or(coalesce([3, 2, 0][x + 1], 1) << (2 * (place % 4))) AS byte
        FROM (SELECT *, row_number() OVER (PARTITION BY variant_no ORDER BY sample_idx) - 1 AS place
              FROM passing_calls)
        GROUP BY variant_no, byte_no""",
)

PGEN_SHARD_CONVERSION = build_query(f"""
    SELECT chr, pos, nullif(variant_id, '.') AS variant_id, ref_allele,
           if(len(alt_alleles) = 0, '.', array_to_string(alt_alleles, ',')) AS alt,
           array_to_string([coalesce(x::text, '.') FOR x IN calls], '') AS calls
    FROM wgs_variants WHERE {IS_AUTOSOME}""")

_GENOTYPE_SETS = """
    SELECT 'array_genotypes' AS dataset, 'all' AS shard, count(DISTINCT variant_no) AS n_rows,
           (SELECT count(*) FROM array_samples WHERE iid IN (FROM cohort)) AS n_samples,
           count(*) - count(x) AS n_missing, coalesce(sum(x), 0)::bigint AS value_sum
    FROM passing_calls
    UNION ALL
    SELECT 'imputed_genotypes', chr, count(DISTINCT variant_no),
           (SELECT count(*) FROM wgs_samples WHERE iid IN (FROM cohort)),
           count(iid) - count(x), coalesce(sum(x), 0)::bigint
    FROM (SELECT n::text AS chr FROM range(1, 23) AS numbers(n))
    LEFT JOIN (SELECT variant_no, chr FROM snvs) USING (chr) LEFT JOIN snv_calls USING (variant_no)
    GROUP BY chr"""

PUBLISH_STUDY_INPUTS = build_query(f"""
    {_GENOTYPE_SETS}
    UNION ALL
    SELECT 'covariates', 'all', count(*), count(DISTINCT IID),
           coalesce(sum(4 - list_count(cells)), 0)::bigint,
           coalesce(sum(list_sum(cells)), 0)::bigint
    FROM (SELECT IID, [INFLUENZA, GROUP_A_STREPTOCOCCAL_INFECTION, PANCREATITIS, PNEUMONIA] AS cells
          FROM covariates)""")

HANDOFF_MANIFEST = build_query(f"""
    SELECT if(shard = 'all', 'genotypes', dataset) AS setting, shard AS chr,
           dataset || if(shard = 'all', '/arrays', '/chr' || shard) || '.qced' AS path,
           n_rows AS n_variants, n_samples
    FROM ({_GENOTYPE_SETS})""")
