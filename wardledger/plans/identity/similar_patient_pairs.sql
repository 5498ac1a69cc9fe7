-- uses: all_patients
WITH named AS (
    SELECT source, patient_id, dob,
        nullif(lower(trim(first_name, $blank)), '') || ' ' || nullif(lower(trim(last_name, $blank)), '') AS name
    FROM all_patients
),
-- DuckDB counts edits in bytes, so each pair's own characters are first mapped to single-byte ones.
pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, dob, a.name AS name_a, b.name AS name_b,
        array_to_string(list_sort(list_distinct(string_split(a.name || b.name, ''))), '') AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS narrow
    FROM named AS a
    JOIN named AS b USING (dob)
    WHERE a.source = 'hospital_a' AND b.source = 'hospital_b' AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT patient_id_a, patient_id_b, dob,
    levenshtein(translate(name_a, alphabet, narrow), translate(name_b, alphabet, narrow))::INT AS distance
FROM pairs
WHERE distance <= 2
