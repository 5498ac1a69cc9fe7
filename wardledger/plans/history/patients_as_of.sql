-- uses: keyed_history
SELECT patient_key, patient_sk, version, first_name, last_name, phone_number, address, effective_date
FROM keyed_history
WHERE effective_date <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
    AND coalesce(expiry_date > TIMESTAMPTZ '2024-06-30 00:00:00+00', true)
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY effective_date DESC, patient_sk DESC) = 1
