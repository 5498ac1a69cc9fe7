-- uses: claim_records
SELECT file_name, source, claim_id, patient_id, service_date, paid_date, claim_amount, remark, batch_no
FROM claim_records
