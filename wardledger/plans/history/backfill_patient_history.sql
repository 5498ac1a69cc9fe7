-- uses: daily_patient_updates
WITH starts AS (
    FROM daily_patient_updates
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY patient_key ORDER BY effective_date)
)
SELECT row_number() OVER (ORDER BY effective_date, patient_key) AS patient_sk,
    patient_key,
    (row_number() OVER by_day)::INT AS version,
    update_id, phone_number, address, effective_date,
    coalesce(lead(effective_date) OVER by_day, TIMESTAMPTZ '2099-12-31 00:00:00+00') AS expiry_date,
    lead(effective_date) OVER by_day IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY patient_key ORDER BY effective_date)
