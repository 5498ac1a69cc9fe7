-- uses: patient_batch
SELECT * EXCLUDE (patient_key, tracked),
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS effective_date,
    TIMESTAMPTZ '2099-12-31 00:00:00+00' AS expiry_date,
    true AS is_current,
    1 AS version,
    row_number() OVER (ORDER BY patient_key) AS patient_sk
FROM patient_batch
