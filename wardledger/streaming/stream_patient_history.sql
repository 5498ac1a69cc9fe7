-- uses: daily_patient_updates, current_patient_versions, keyed_history
WITH added AS (
    SELECT daily.*, coalesce(stored.version, 0) AS stored_version
    FROM daily_patient_updates AS daily
    LEFT JOIN current_patient_versions AS stored USING (patient_key)
    QUALIFY daily.tracked IS DISTINCT FROM
        coalesce(lag(daily.tracked) OVER (PARTITION BY patient_key ORDER BY daily.effective_date), stored.tracked)
),
changed AS (
    SELECT patient_key, count(*) OVER patient AS n_added, 1::BIGINT AS n_current,
        (stored_version + n_added)::INT AS version, effective_date, last_name, phone_number, address
    FROM added
    WINDOW patient AS (PARTITION BY patient_key)
    QUALIFY effective_date = max(effective_date) OVER patient
)
SELECT * FROM changed
UNION ALL
SELECT patient_key, 0, n_current, version, effective_date, last_name, phone_number, address
FROM current_patient_versions
JOIN (SELECT patient_key, count(*) AS n_current FROM keyed_history WHERE is_current GROUP BY ALL)
    USING (patient_key)
SEMI JOIN daily_patient_updates USING (patient_key)
ANTI JOIN changed USING (patient_key)
