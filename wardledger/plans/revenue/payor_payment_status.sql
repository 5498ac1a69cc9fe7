-- uses: clean_transactions
SELECT source, payor_id,
    count(*) FILTER (payment_status = 'Paid') AS n_paid,
    count(*) FILTER (payment_status = 'Partial') AS n_partial,
    count(*) FILTER (payment_status = 'Denied') AS n_denied,
    count(*) FILTER (payment_status = 'Pending') AS n_pending,
    n_denied / nullif(count(*) - n_pending, 0) AS denial_rate,
    avg(coverage_percent) FILTER (payment_status <> 'Pending' AND isfinite(coverage_percent)) AS mean_coverage
FROM clean_transactions
GROUP BY source, payor_id
