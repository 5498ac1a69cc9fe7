-- uses: charges, keyed_history
WITH valid AS (
    SELECT patient_key, service_date, patient_sk, version, address
    FROM (SELECT DISTINCT patient_key, service_date, service_date::TIMESTAMP AT TIME ZONE 'UTC' AS served FROM charges)
    JOIN keyed_history USING (patient_key)
    WHERE effective_date <= served AND coalesce(expiry_date, 'infinity') > served
    QUALIFY row_number() OVER (PARTITION BY patient_key, service_date ORDER BY effective_date DESC, patient_sk DESC) = 1
)
SELECT source, transaction_id, patient_sk, version, address,
    CASE
        WHEN (patient_key IN (SELECT patient_key FROM keyed_history)) IS NOT TRUE THEN 'unknown_patient'
        WHEN service_date IS NULL THEN 'undated'
        WHEN patient_sk IS NULL THEN 'no_version'
        ELSE 'matched'
    END AS outcome
FROM charges
LEFT JOIN valid USING (patient_key, service_date)
