-- uses: charges, all_patients
WITH people AS (
    SELECT lower(trim(unified_patient_id, $blank)) AS patient_key,
        floor((DATE '2025-01-01' - dob) / 365) AS age,
        lower(trim(gender, $blank)) AS gender
    FROM all_patients
    QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY patient_id) = 1
)
SELECT source,
    CASE
        WHEN age IS NULL OR age < 0 THEN 'unknown'
        WHEN age < 18 THEN '0-17'
        WHEN age < 45 THEN '18-44'
        WHEN age < 65 THEN '45-64'
        ELSE '65+'
    END AS age_band,
    gender, line_of_business,
    count(*) AS n_transactions,
    count(DISTINCT people.patient_key) AS n_patients,
    sum(amount_in_cents)::BIGINT AS billed_cents,
    sum(paid_in_cents)::BIGINT AS paid_cents
FROM charges
LEFT JOIN people USING (patient_key)
GROUP BY ALL
