-- Register rows (without update_id) and feed rows, with clean names and phones and their compared values.
-- uses: all_patients, title_cased_names, formatted_phones
WITH cleaned AS (
    SELECT update_id, extracted_at, patient_id,
        given.titled AS first_name, family.titled AS last_name, middle.titled AS middle_name,
        ssn, formatted AS phone_number, gender, dob, address, modified_date, source,
        source || '_' || patient_id AS unified_patient_id
    FROM (FROM all_patients UNION ALL BY NAME SELECT DISTINCT * FROM patient_updates)
    LEFT JOIN title_cased_names AS given ON given.name = first_name
    LEFT JOIN title_cased_names AS family ON family.name = last_name
    LEFT JOIN title_cased_names AS middle ON middle.name = middle_name
    LEFT JOIN formatted_phones USING (phone_number)
)
SELECT *,
    lower(trim(unified_patient_id, $blank)) AS patient_key,
    [
        lower(trim(value, $blank))
        FOR value IN [first_name, last_name, middle_name, ssn, phone_number, gender, dob::TEXT, address]
    ] AS tracked
FROM cleaned
