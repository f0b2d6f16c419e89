"""Brute-force reference implementations of the :mod:`demandloom.llm.queries` that can be expressed in DuckDB SQL."""

# Lowercase ASCII letters only.
_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SUBSTRING_DEDUP = """
WITH bytes AS (
    SELECT doc_id, generate_subscripts(spelled, 1) AS place, unnest(spelled) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS spelled FROM documents)
), windows AS (
    SELECT doc_id, place, doc_id > min(doc_id) OVER (PARTITION BY content[place:place + 49]) AS is_repeat
    FROM (SELECT doc_id, encode(text) AS content, unnest(range(1, strlen(text) - 48)) AS place FROM documents)
), judged AS (
    SELECT *, coalesce(bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING), false) AS goes
    FROM bytes LEFT JOIN windows USING (doc_id, place)
), marked AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span FROM judged
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(2, len(words) - 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

_BENCHMARK_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WINDOWS = "[array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]"

BENCHMARK_OVERLAP = f"""
WITH worded AS (
    SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_BENCHMARK_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), passages AS (
    SELECT doc_id, width, generate_subscripts(runs, 1) AS start, unnest(runs) AS passage
    FROM (SELECT doc_id, width, {_WINDOWS} AS runs FROM worded, (SELECT DISTINCT width FROM items))
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word
    FROM passages JOIN (SELECT item, unnest({_WINDOWS}) AS passage FROM items) USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
