"""DuckDB SQL for the corpus results that can be expressed entirely in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

LINKED_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')))
            AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other),
degrees AS (SELECT one AS doc_id, count(*) AS degree FROM links WHERE one <> other GROUP BY ALL)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, coalesce(degree, 0) AS n_links
FROM reached JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

BENCHMARK_CONTAMINATION = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item, n,
        unnest(list_transform(range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS passage
    FROM items WHERE n > 0),
passages AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS first_word,
        unnest(list_transform(range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS passage
    FROM split, (SELECT DISTINCT n FROM windows)),
hit_words AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + n)) AS word FROM passages JOIN windows USING (passage)),
hits AS (SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS items FROM hit_words GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
