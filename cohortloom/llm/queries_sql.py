"""DuckDB reference implementations of the queries in ``queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""

REPEATS_REMOVED = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

HAMMING_NEIGHBOURS = """
WITH usual AS (
    SELECT len(embedding) AS dimensions FROM embeddings WHERE len(embedding) > 0
    GROUP BY ALL ORDER BY count(*) DESC, dimensions LIMIT 1
),
codes AS (
    SELECT vec_id,
           array_to_string([IF(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '')::BIT
           AS code
    FROM embeddings WHERE len(embedding) = (FROM usual)
),
distances AS (
    SELECT asking.vec_id AS query_id, other.vec_id AS neighbour_id,
           bit_count(xor(asking.code, other.code))::INTEGER AS distance
    FROM codes AS asking, codes AS other WHERE asking.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10
"""
