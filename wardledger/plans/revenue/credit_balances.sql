-- uses: charges
SELECT source, payor_id,
    count(*) AS n_overpaid,
    sum(credit)::BIGINT AS credit_cents,
    coalesce(sum(credit) FILTER (DATE '2025-01-01' - paid_date > 60), 0)::BIGINT AS overdue_cents,
    min(paid_date) AS oldest_payment
FROM (SELECT *, paid_in_cents - amount_in_cents AS credit FROM charges)
WHERE isfinite(amount) AND amount > 0 AND credit > 0
GROUP BY source, payor_id
