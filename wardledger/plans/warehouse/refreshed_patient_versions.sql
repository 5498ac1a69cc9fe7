-- Each patient key's current version after the registers have been merged into the history.
-- uses: merge_patient_history
SELECT lower(trim(unified_patient_id, $blank)) AS patient_key, patient_sk, version, address
FROM merge_patient_history
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY version DESC, patient_sk DESC) = 1
