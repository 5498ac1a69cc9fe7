WITH prepared AS (
    SELECT patient_sk, unified_patient_id, address, lower(trim(unified_patient_id, $blank)) AS patient_key,
        effective_date::TIMESTAMPTZ AS began,
        if(expiry_date < '2099-12-31', expiry_date::TIMESTAMPTZ, NULL) AS ended,
        coalesce(is_current, false) AS was_current,
        coalesce(version, 1) AS old_version
    FROM patient_history
),
started AS (
    SELECT *,
        coalesce(
            began,
            lag(greatest(began, ended) IGNORE NULLS) OVER (PARTITION BY patient_key ORDER BY old_version, patient_sk),
            TIMESTAMPTZ '1900-01-01 00:00:00+00'
        ) AS start,
        was_current AND 1 = row_number() OVER (
            PARTITION BY patient_key, was_current ORDER BY old_version DESC, patient_sk DESC
        ) AS stays_current
    FROM prepared
)
SELECT patient_sk, unified_patient_id, address,
    max(start) OVER versions AS effective_date,
    if(
        lead(start) OVER versions IS NULL,
        TIMESTAMPTZ '2099-12-31 00:00:00+00',
        greatest(start, lead(start) OVER versions)
    ) AS expiry_date,
    lead(start) OVER versions IS NULL AS is_current,
    (row_number() OVER versions)::INT AS version
FROM started
WINDOW versions AS (PARTITION BY patient_key ORDER BY stays_current, start, old_version, patient_sk)
