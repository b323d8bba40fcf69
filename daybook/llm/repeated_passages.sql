-- What is left of each document without the bytes of any 50-byte string that a document with a smaller id has too.
WITH bytes AS (
    SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(text), '..') AS pairs FROM documents)
), windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM bytes
), starts AS (
    SELECT doc_id, place, byte, length(content) = 100 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS is_repeat
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM starts
), runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_run
    FROM marked
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (opens_run) AS n_spans,
       sha256(unhex(ifnull(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents
LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
