-- uses: claim_fact_rows
SELECT claim_sk, source, claim_id, patient_id, service_date, paid_date, claim_amount, file_name,
    unified_patient_id, patient_sk, service_date_sk, paid_date_sk
FROM claim_fact_rows
