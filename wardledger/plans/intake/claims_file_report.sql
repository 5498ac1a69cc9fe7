-- uses: claim_line_fields
WITH files AS (
    SELECT file_name,
        any_value(fields) FILTER (is_header) AS headings,
        bool_and(quotes_closed) AS quotes_closed,
        max(len(fields)) AS widest,
        count(*) FILTER (NOT is_header) AS n_lines
    FROM (SELECT DISTINCT file_name FROM claim_lines)
    LEFT JOIN claim_line_fields USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
    CASE
        WHEN file_name LIKE '%/%' OR file_name NOT LIKE '%.csv' THEN 'ignored'
        WHEN headings IS NULL OR NOT quotes_closed OR widest > len(headings) THEN 'unreadable'
        WHEN list_contains(headings, 'PatientID') THEN 'accepted'
        ELSE 'no_patient_id'
    END AS status,
    [name FOR name IN ['hospital_a', 'hospital_b'] IF contains(lower(file_name), name)][1] AS source,
    if(status = 'accepted', n_lines, 0) AS n_records
FROM files
