-- uses: cleaned_patient_rows
SELECT * EXCLUDE (update_id, extracted_at, patient_key, tracked),
    floor((DATE '2025-01-01' - dob) / 365)::INT AS age,
    (list_count(tracked) < 8 OR modified_date IS NULL OR patient_id IS NULL)::INT AS data_quality_flag
FROM cleaned_patient_rows
WHERE update_id IS NULL
