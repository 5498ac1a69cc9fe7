-- uses: charges, current_charges
SELECT source, service_date, count(*) AS n_rows,
    sum(amount_in_cents)::BIGINT AS billed_cents, sum(paid_in_cents)::BIGINT AS paid_cents
FROM (
    FROM charges WHERE (service_date BETWEEN '2024-12-01' AND '2025-01-31') IS NOT TRUE
    UNION ALL BY NAME
    FROM current_charges WHERE service_date BETWEEN '2024-12-01' AND '2025-01-31'
)
GROUP BY source, service_date
