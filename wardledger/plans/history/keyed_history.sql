-- The stored patient history with each row's patient key and compared values.
SELECT *,
    lower(trim(unified_patient_id, $blank)) AS patient_key,
    [
        lower(trim(value, $blank))
        FOR value IN [first_name, last_name, middle_name, ssn, phone_number, gender, dob::TEXT, address]
    ] AS tracked
FROM patient_history
