-- uses: claim_reports
SELECT * EXCLUDE (source, status, service_day, claim_day, paid_day), count(*) AS n_copies
FROM claim_reports
GROUP BY ALL
