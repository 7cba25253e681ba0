"""DuckDB SQL equivalents of the queries in ``structure`` that have a uniquely defined result."""

from cohortloom.queries.common_sql import build_query

LD_PAIRS = build_query(
    """
    SELECT variant_a, variant_b, count(*) AS n_both,
           pow(count(*) * sum(x * y) - sum(x) * sum(y), 2)
           / nullif((count(*) * sum(x * x) - pow(sum(x), 2))
                    * (count(*) * sum(y * y) - pow(sum(y), 2)), 0) AS r2
    FROM (SELECT a.variant_no AS variant_a, b.variant_no AS variant_b,
                 unnest(a.xs) AS x, unnest(b.xs) AS y
          FROM listed a JOIN listed b USING (chr)
          WHERE a.variant_no < b.variant_no AND abs(a.pos - b.pos) <= 50000)
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY variant_a, variant_b HAVING r2 >= 0.2""",
    listed="""
        SELECT variant_no, chr, pos, list(x ORDER BY sample_idx) AS xs
        FROM passing_variants JOIN passing_calls USING (variant_no, chr) GROUP BY ALL""",
)

KINSHIP_PAIRS = build_query(
    """
    SELECT a.iid AS iid_a, b.iid AS iid_b, bit_count(a.one & b.one) AS both_het,
           bit_count((a.zero & b.two) | (a.two & b.zero)) AS opposite,
           bit_count(a.one & b.seen) + bit_count(a.seen & b.one) AS het_sum,
           (both_het - 2 * opposite) / nullif(het_sum, 0) AS kinship
    FROM masks a JOIN masks b ON a.iid < b.iid WHERE kinship >= 0.0884""",
    masks="""
        SELECT iid, translate(xs, '012.', '1000')::bit AS zero,
               translate(xs, '012.', '0100')::bit AS one, translate(xs, '012.', '0010')::bit AS two,
               translate(xs, '012.', '1110')::bit AS seen
        FROM (SELECT iid, string_agg(coalesce(x::text, '.'), '' ORDER BY variant_no) AS xs
              FROM passing_calls GROUP BY iid)""",
)

FAMILY_CLUSTERS = build_query(
    """
    SELECT iid, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY iid""",
    links=f"""
        SELECT unnest([iid_a, iid_b]) AS one_end, unnest([iid_b, iid_a]) AS other_end
        FROM ({KINSHIP_PAIRS}) WHERE kinship >= 0.177""",
    reached="""
        WITH RECURSIVE walk(iid, relative) AS (
            SELECT iid, iid FROM array_samples WHERE iid IN (FROM cohort)
            UNION SELECT iid, other_end FROM walk JOIN links ON one_end = relative)
        FROM walk""",
)
