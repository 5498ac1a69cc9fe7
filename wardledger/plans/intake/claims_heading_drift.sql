-- uses: claim_line_fields, claims_file_report
WITH judged AS (
    SELECT *, sum(n_records) OVER (PARTITION BY source) AS all_records
    FROM claims_file_report
    WHERE status <> 'ignored'
),
usage AS (
    SELECT DISTINCT judged.*, coalesce(unnest(fields), '') AS heading
    FROM judged
    JOIN claim_line_fields USING (file_name)
    WHERE is_header AND quotes_closed
)
SELECT source, heading,
    heading IN (
        'ClaimID', 'PatientID', 'EncounterID', 'PayorID', 'ServiceDate', 'ClaimDate', 'PaidDate',
        'ClaimAmount', 'PaidAmount', 'ClaimStatus', 'Remark', 'BatchNo'
    ) AS is_known,
    status,
    count(*) AS n_files,
    sum(usage.n_records)::BIGINT AS n_records,
    sum(usage.n_records) / nullif(max(all_records), 0) AS record_share
FROM usage
GROUP BY source, heading, status
