-- Each patient's last update of each UTC day, cleaned.
-- uses: cleaned_patient_rows
SELECT *, date_trunc('day', extracted_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS effective_date
FROM cleaned_patient_rows
WHERE update_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_key, effective_date ORDER BY extracted_at DESC, update_id DESC
) = 1
