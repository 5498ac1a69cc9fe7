-- uses: all_patients
WITH RECURSIVE records AS (
    SELECT unified_patient_id AS id, source, dob,
        regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn,
        regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone,
        lower(trim(first_name, $blank)) AS first_name,
        lower(trim(last_name, $blank)) AS last_name
    FROM all_patients
),
links AS (
    SELECT id, ['ssn', ssn] AS link FROM records WHERE length(ssn) = 9 AND ssn <> repeat(ssn[1], 9)
    UNION ALL
    SELECT id, ['phone', dob::TEXT, phone[-10:]] FROM records WHERE dob IS NOT NULL AND length(phone) >= 10
    UNION ALL
    SELECT id, ['name', dob::TEXT, first_name, last_name]
    FROM records
    WHERE dob IS NOT NULL AND first_name <> '' AND last_name <> ''
),
spokes AS (SELECT id, min(id) OVER (PARTITION BY link) AS hub FROM links),
neighbours AS (SELECT id, hub AS neighbour FROM spokes UNION SELECT hub, id FROM spokes),
reached AS (
    SELECT id, id AS origin FROM records
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (id) WHERE origin < neighbour
)
SELECT id AS unified_patient_id, person_id,
    count(*) OVER person AS n_records,
    (count(DISTINCT source) OVER person)::INT AS n_sources
FROM (SELECT id, min(origin) AS person_id FROM reached GROUP BY id)
JOIN records USING (id)
WINDOW person AS (PARTITION BY person_id)
