-- uses: charges, all_patients, keyed_history
WITH orphans AS (
    SELECT patient_key, count(*) AS n_transactions, sum(amount_in_cents)::BIGINT AS billed_cents
    FROM charges
    ANTI JOIN all_patients ON patient_key = lower(trim(all_patients.unified_patient_id, $blank))
    GROUP BY patient_key
),
arrivals AS (
    SELECT lower(trim(source || '_' || patient_id, $blank)) AS patient_key, min(extracted_at) AS arrived_at
    FROM patient_updates
    GROUP BY patient_key
)
SELECT patient_key,
    CASE
        WHEN patient_key IS NULL THEN 'no_id'
        WHEN patient_key IN (SELECT patient_key FROM keyed_history) THEN 'in_history'
        WHEN arrived_at IS NOT NULL THEN 'arrived_late'
        ELSE 'unknown'
    END AS resolution,
    arrived_at, n_transactions, billed_cents
FROM orphans
LEFT JOIN arrivals USING (patient_key)
