"""DuckDB reference queries for the results that can be expressed in SQL, run on views named after the input tables."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS_SQL = """
WITH rules(action, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN split_part(split_part(url[instr(url, '://') + 3:], '#', 1), '?', 1)
                ELSE '' END AS address
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
)
SELECT page_id, host, path, best.rule, coalesce(best.action, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, action
    FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule_host || rule_path) DESC
    LIMIT 1
) AS best ON true
"""

# Covers the license scan columns that depend only on the three base phrases.
BASE_LICENSE_POSITIONS_SQL = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license'
                THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT split.doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places ON places.doc_id = split.doc_id AND label IS NOT NULL
GROUP BY ALL
"""
