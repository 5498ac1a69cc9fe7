-- uses: merge_patient_history, refreshed_patient_versions, charges, claim_fact_rows
-- uses: load_dim_providers, load_dim_procedures, load_dim_date
WITH renewed AS (SELECT patient_key FROM refreshed_patient_versions ANTI JOIN patient_history USING (patient_sk))
SELECT 'dim_patients' AS table_name, count(*) AS n_rows, max(patient_sk) AS max_key,
    count(*) FILTER (patient_sk NOT IN (SELECT patient_sk FROM patient_history)) AS n_new_version,
    count(*) FILTER (is_current) AS n_current
FROM merge_patient_history
UNION ALL
SELECT 'dim_providers', count(*), max(provider_sk), NULL, NULL FROM load_dim_providers
UNION ALL
SELECT 'dim_procedures', count(*), max(procedure_sk), NULL, NULL FROM load_dim_procedures
UNION ALL
SELECT 'dim_date', count(*), max(date_sk), NULL, NULL FROM load_dim_date
UNION ALL
SELECT 'fact_transactions', count(*), NULL, count(*) FILTER (patient_key IN (FROM renewed)), NULL
FROM charges
UNION ALL
SELECT 'fact_claims', count(*), max(claim_sk),
    count(*) FILTER (lower(trim(unified_patient_id, $blank)) IN (FROM renewed)), NULL
FROM claim_fact_rows
