-- uses: charges
SELECT source, dept_id, service_date,
    count(*) AS n_transactions,
    count(*) FILTER (insert_date - service_date > 7) AS n_late,
    sum(amount_in_cents)::BIGINT AS billed_cents,
    sum(paid_in_cents)::BIGINT AS paid_cents
FROM charges
GROUP BY source, dept_id, service_date
