-- uses: clean_patients, master_patient_index, patient_field_states
WITH records AS (
    SELECT *, row_number() OVER (ORDER BY modified_date NULLS FIRST, unified_patient_id) AS recency
    FROM clean_patients
    JOIN master_patient_index USING (unified_patient_id)
    JOIN (
        SELECT unified_patient_id, list(field) FILTER (state = 'usable') AS usable
        FROM patient_field_states
        GROUP BY unified_patient_id
    ) USING (unified_patient_id)
)
SELECT person_id,
    arg_max(first_name, recency) FILTER (list_contains(usable, 'first_name')) AS first_name,
    arg_max(last_name, recency) FILTER (list_contains(usable, 'last_name')) AS last_name,
    arg_max(middle_name, recency) FILTER (list_contains(usable, 'middle_name')) AS middle_name,
    arg_max(ssn, recency) FILTER (list_contains(usable, 'ssn')) AS ssn,
    arg_max(phone_number, recency) FILTER (list_contains(usable, 'phone_number')) AS phone_number,
    arg_max(gender, recency) FILTER (list_contains(usable, 'gender')) AS gender,
    arg_max(dob, recency) FILTER (list_contains(usable, 'dob')) AS dob,
    arg_max(address, recency) FILTER (list_contains(usable, 'address')) AS address,
    max(modified_date) AS modified_date,
    count(*) AS n_records
FROM records
GROUP BY person_id
