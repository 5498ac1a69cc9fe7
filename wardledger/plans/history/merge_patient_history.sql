-- uses: patient_batch, keyed_history, current_patient_versions
WITH added AS (
    SELECT batch.*,
        TIMESTAMPTZ '2025-01-01 00:00:00+00' AS effective_date,
        TIMESTAMPTZ '2099-12-31 00:00:00+00' AS expiry_date,
        true AS is_current,
        coalesce(stored.version, 0) + 1 AS version,
        (SELECT coalesce(max(patient_sk), 0) FROM patient_history)
            + row_number() OVER (ORDER BY patient_key) AS patient_sk
    FROM patient_batch AS batch
    LEFT JOIN current_patient_versions AS stored USING (patient_key)
    WHERE batch.tracked IS DISTINCT FROM stored.tracked
),
kept AS (
    SELECT * EXCLUDE (closes) REPLACE (
        if(closes, TIMESTAMPTZ '2025-01-01 00:00:00+00', expiry_date) AS expiry_date,
        coalesce(is_current AND NOT closes, false) AS is_current,
        coalesce(version, 1) AS version
    )
    FROM (SELECT *, is_current AND patient_key IN (SELECT patient_key FROM added) AS closes FROM keyed_history)
)
SELECT * EXCLUDE (patient_key, tracked) FROM (FROM added UNION ALL BY NAME FROM kept)
