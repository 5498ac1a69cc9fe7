-- Every tracked field of every register row, with its state.
-- uses: all_patients
WITH cells AS (
    SELECT source, unified_patient_id, dob,
        unnest(['first_name', 'last_name', 'middle_name', 'ssn', 'phone_number', 'gender', 'dob', 'address']) AS field,
        unnest([first_name, last_name, middle_name, ssn, phone_number, gender, dob::TEXT, address]) AS value
    FROM all_patients
)
SELECT source, unified_patient_id, field,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN trim(value, $blank) = '' THEN 'blank'
        WHEN field = 'phone_number' AND length(digits) < 10 THEN 'invalid'
        WHEN field = 'ssn' AND (length(digits) <> 9 OR digits = repeat(digits[1], 9)) THEN 'invalid'
        WHEN field = 'dob' AND dob NOT BETWEEN DATE '1900-01-02' AND DATE '2025-01-01' THEN 'invalid'
        ELSE 'usable'
    END AS state
FROM (SELECT *, regexp_replace(value, '[^0-9]', '', 'g') AS digits FROM cells)
