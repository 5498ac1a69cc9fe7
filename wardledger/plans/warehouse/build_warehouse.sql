-- uses: first_patient_load, load_dim_providers, load_dim_procedures, load_dim_date
-- uses: fact_transactions, claim_fact_rows
SELECT 'dim_patients' AS table_name, count(*) AS n_rows, count(DISTINCT patient_sk) AS n_patients,
    count(DISTINCT effective_date) AS n_days, 0::BIGINT AS n_unlinked, NULL::DOUBLE AS billed
FROM first_patient_load
UNION ALL
SELECT 'dim_providers', count(*), NULL, NULL, 0, NULL FROM load_dim_providers
UNION ALL
SELECT 'dim_procedures', count(*), NULL, NULL, 0, NULL FROM load_dim_procedures
UNION ALL
SELECT 'dim_date', count(*), NULL, count(DISTINCT date), 0, NULL FROM load_dim_date
UNION ALL
SELECT 'fact_transactions', count(*), count(DISTINCT patient_sk), count(DISTINCT service_date),
    count(*) - count(patient_sk + provider_sk + procedure_sk + service_date_sk), coalesce(sum(amount), 0)
FROM fact_transactions
UNION ALL
SELECT 'fact_claims', count(*), count(DISTINCT patient_sk), count(DISTINCT service_date),
    count(*) - count(patient_sk + service_date_sk + paid_date_sk), NULL
FROM claim_fact_rows
