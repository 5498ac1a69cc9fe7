-- The encounters that have a patient and a date, with their patient key.
SELECT *, lower(trim(source || '_' || patient_id, $blank)) AS patient_key
FROM encounters
WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
