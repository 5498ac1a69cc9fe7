-- uses: patient_batch, current_patient_versions
WITH compared AS (
    SELECT patient_key, stored.patient_sk AS current_sk,
        list_filter(
            ['first_name', 'last_name', 'middle_name', 'ssn', 'phone_number', 'gender', 'dob', 'address'],
            lambda name, i: stored.patient_sk IS NOT NULL AND batch.tracked[i] IS DISTINCT FROM stored.tracked[i]
        ) AS differing
    FROM patient_batch AS batch
    LEFT JOIN current_patient_versions AS stored USING (patient_key)
)
SELECT patient_key,
    CASE WHEN current_sk IS NULL THEN 'new' WHEN differing = [] THEN 'unchanged' ELSE 'changed' END AS change_type,
    array_to_string(differing, ',') AS changed_columns,
    current_sk
FROM compared
