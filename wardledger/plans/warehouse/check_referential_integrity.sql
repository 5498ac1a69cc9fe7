-- uses: fact_transactions, claim_fact_rows, first_patient_keys
-- uses: load_dim_providers, load_dim_procedures, load_dim_date
WITH checks (fact_table, fact_key, dim_table) AS (
    VALUES
        ('fact_transactions', 'patient_sk', 'dim_patients'),
        ('fact_transactions', 'provider_sk', 'dim_providers'),
        ('fact_transactions', 'procedure_sk', 'dim_procedures'),
        ('fact_transactions', 'service_date_sk', 'dim_date'),
        ('fact_claims', 'patient_sk', 'dim_patients'),
        ('fact_claims', 'service_date_sk', 'dim_date'),
        ('fact_claims', 'paid_date_sk', 'dim_date')
),
used AS (
    SELECT 'fact_transactions' AS fact_table,
        unnest(['patient_sk', 'provider_sk', 'procedure_sk', 'service_date_sk']) AS fact_key,
        unnest([patient_sk, provider_sk, procedure_sk, service_date_sk]) AS sk
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_claims',
        unnest(['patient_sk', 'service_date_sk', 'paid_date_sk']),
        unnest([patient_sk, service_date_sk, paid_date_sk])
    FROM claim_fact_rows
),
known AS (
    SELECT 'dim_patients' AS dim_table, patient_sk AS sk FROM first_patient_keys
    UNION ALL SELECT 'dim_providers', provider_sk FROM load_dim_providers
    UNION ALL SELECT 'dim_procedures', procedure_sk FROM load_dim_procedures
    UNION ALL SELECT 'dim_date', date_sk FROM load_dim_date
)
SELECT checks.*, count(used.fact_key) AS n_rows, count(used.fact_key) - count(known.sk) AS n_missing
FROM checks
LEFT JOIN used USING (fact_table, fact_key)
LEFT JOIN known USING (dim_table, sk)
GROUP BY ALL
