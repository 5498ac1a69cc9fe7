-- Byte by byte, what is left of each document without the 50-byte strings that one with a smaller id also has.
-- Ids are taken to be distinct and not null.
WITH spelled AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents
),
bytes AS (
    SELECT doc_id, generate_subscripts(digits, 1) AS place, unnest(digits) AS byte FROM spelled
),
strings AS (
    SELECT *, string_agg(byte, '') OVER (in_order ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM bytes
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
copies AS (
    SELECT *, length(ahead) = 2 * 50 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS starts_copy FROM strings
),
covered AS (
    SELECT
        *,
        bool_or(starts_copy) OVER (in_order ROWS 49 PRECEDING) AS removed,
        bool_or(starts_copy) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM copies
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
