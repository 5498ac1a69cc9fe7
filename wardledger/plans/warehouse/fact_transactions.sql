-- uses: charges, first_patient_keys, load_dim_providers, load_dim_procedures, load_dim_date
SELECT source, transaction_id, patient_sk, provider_sk, procedure_sk, date_sk AS service_date_sk,
    service_date, amount, amount_type, paid_amount, claim_id, payor_id, visit_type
FROM charges
LEFT JOIN first_patient_keys USING (patient_key)
LEFT JOIN load_dim_providers AS providers ON providers.provider_id IS NOT DISTINCT FROM charges.provider_id
LEFT JOIN load_dim_procedures AS codes ON codes.procedure_code IS NOT DISTINCT FROM charges.procedure_code::TEXT
LEFT JOIN load_dim_date ON date = service_date
