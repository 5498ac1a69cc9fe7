-- The one cleaned register row per patient key that a load applies.
-- uses: clean_patients, cleaned_patient_rows
SELECT clean_patients.*, patient_key, tracked
FROM clean_patients
JOIN (FROM cleaned_patient_rows WHERE update_id IS NULL) USING (unified_patient_id)
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY unified_patient_id) = 1
