"""DuckDB SQL equivalents of the exact corpus jobs. Document ids are assumed to be unique."""

GROUP_NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
               AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

# Texts are hex-encoded, two digits per byte, and `pos` is a zero-based byte offset.
REMOVE_REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(len(digits) // 2)) AS pos,
           unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS string
    FROM bytes
),
repeats AS (
    SELECT doc_id, pos, byte, len(string) = 200
           AND row_number() OVER (PARTITION BY string ORDER BY doc_id, pos) > 1 AS is_repeat
    FROM strings
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (along ROWS 99 PRECEDING) AS gone,
           bool_or(is_repeat) OVER (along ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows
    FROM repeats WINDOW along AS (PARTITION BY doc_id ORDER BY pos)
)
SELECT doc_id, count(pos) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (gone AND follows IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY pos) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY ALL"""

FIND_BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
),
worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
),
words AS (SELECT is_item, id, unnest(range(len(w))) AS pos, unnest(w) AS word FROM worded),
runs AS MATERIALIZED (
    SELECT is_item, id, pos, list(word) OVER (
        PARTITION BY is_item, id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
),
windows AS (
    SELECT id AS item_id, run AS gram FROM runs WHERE is_item AND (len(run) = 10 OR pos = 0)
),
covered AS (
    SELECT id, item_id, unnest(range(pos, pos + width)) AS word
    FROM runs, (SELECT DISTINCT len(gram) AS width FROM windows), windows
    WHERE NOT is_item AND len(run) >= width AND run[:width] = gram
),
leaks AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM covered GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM worded LEFT JOIN leaks USING (id) WHERE NOT is_item"""
