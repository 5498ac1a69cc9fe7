-- The records of the accepted claims files, under the known headings.
-- uses: claim_line_fields, claims_file_report
SELECT file_name, source,
    record.fields[list_position(header.fields, 'ClaimID')] AS claim_id,
    record.fields[list_position(header.fields, 'PatientID')] AS patient_id,
    record.fields[list_position(header.fields, 'EncounterID')] AS encounter_id,
    record.fields[list_position(header.fields, 'PayorID')] AS payor_id,
    record.fields[list_position(header.fields, 'ServiceDate')] AS service_date,
    record.fields[list_position(header.fields, 'ClaimDate')] AS claim_date,
    record.fields[list_position(header.fields, 'PaidDate')] AS paid_date,
    record.fields[list_position(header.fields, 'ClaimAmount')] AS claim_amount,
    record.fields[list_position(header.fields, 'PaidAmount')] AS paid_amount,
    record.fields[list_position(header.fields, 'ClaimStatus')] AS claim_status,
    record.fields[list_position(header.fields, 'Remark')] AS remark,
    record.fields[list_position(header.fields, 'BatchNo')] AS batch_no
FROM claims_file_report
JOIN (FROM claim_line_fields WHERE is_header) AS header USING (file_name)
JOIN (FROM claim_line_fields WHERE NOT is_header) AS record USING (file_name)
WHERE status = 'accepted'
