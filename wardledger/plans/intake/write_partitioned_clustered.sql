-- uses: claim_reports
SELECT service_day, count(*) AS n_rows, count(DISTINCT claim_id) AS n_claims,
    min(claim_id) AS min_claim_id, max(claim_id) AS max_claim_id
FROM claim_reports
GROUP BY service_day
