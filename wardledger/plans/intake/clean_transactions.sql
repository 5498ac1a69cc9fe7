-- Without the random transaction_key.
-- uses: all_transactions
SELECT * REPLACE (procedure_code::TEXT AS procedure_code),
    CASE
        WHEN amount = 0 AND paid_amount <> 0 THEN sign(paid_amount) * 'inf'::DOUBLE
        WHEN isinf(paid_amount / amount) THEN paid_amount / amount
        WHEN isfinite(paid_amount / amount) THEN round_even(paid_amount / amount * 100, 0) / 100
        ELSE 0
    END AS coverage_percent,
    CASE
        WHEN paid_amount IS NULL THEN 'Pending'
        WHEN paid_amount = 0 THEN 'Denied'
        WHEN paid_amount < amount THEN 'Partial'
        ELSE 'Paid'
    END AS payment_status,
    year(service_date)::INT AS year,
    month(service_date)::INT AS month,
    quarter(service_date)::INT AS quarter,
    dayname(service_date) AS weekday
FROM all_transactions
