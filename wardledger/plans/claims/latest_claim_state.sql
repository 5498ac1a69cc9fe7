-- uses: claim_reports
SELECT claim_id, status, claim_amount, paid_amount, received_at,
    min(received_at) OVER reports AS first_received_at,
    count(DISTINCT file_name) OVER reports AS n_files
FROM claim_reports
WHERE claim_id IS NOT NULL
WINDOW reports AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (
    reports
    ORDER BY received_at DESC, paid_amount DESC NULLS LAST, claim_amount DESC NULLS LAST, status DESC NULLS LAST
) = 1
