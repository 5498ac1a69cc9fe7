-- uses: all_patients
SELECT row_number() OVER (ORDER BY unified_patient_id) AS patient_sk, unified_patient_id,
    first_name, last_name, middle_name, gender, dob, ssn, phone_number, address, source
FROM all_patients
