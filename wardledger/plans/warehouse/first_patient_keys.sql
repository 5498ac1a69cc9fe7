-- The surrogate key that a first load gives each patient key.
-- uses: first_patient_load
SELECT lower(trim(unified_patient_id, $blank)) AS patient_key, patient_sk FROM first_patient_load
