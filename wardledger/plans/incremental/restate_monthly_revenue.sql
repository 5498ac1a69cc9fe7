-- uses: charges, current_charges
SELECT source, date_trunc('month', service_date)::DATE AS month,
    count(*) FILTER (is_old) AS old_rows,
    count(*) FILTER (NOT is_old) AS new_rows,
    sum(if(is_old, amount_in_cents, 0))::BIGINT AS old_billed_cents,
    sum(if(is_old, 0, amount_in_cents))::BIGINT AS new_billed_cents,
    sum(if(is_old, paid_in_cents, 0))::BIGINT AS old_paid_cents,
    sum(if(is_old, 0, paid_in_cents))::BIGINT AS new_paid_cents
FROM (SELECT *, true AS is_old FROM charges UNION ALL BY NAME SELECT *, false AS is_old FROM current_charges)
GROUP BY ALL
