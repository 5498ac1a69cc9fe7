-- The non-empty lines of the claims files, split into unquoted fields.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM claim_lines
    WHERE line_text <> ''
),
terminated AS (
    SELECT file_name, is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS line
    FROM marked
)
SELECT file_name, is_header,
    regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)*') AS quotes_closed,
    [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] AS fields
FROM terminated
