-- uses: distinct_transaction_updates
SELECT source, transaction_id, update_id, modified_date, amount, paid_amount,
    CASE
        WHEN paid_amount IS NULL THEN 'Pending'
        WHEN paid_amount = 0 THEN 'Denied'
        WHEN paid_amount < amount THEN 'Partial'
        ELSE 'Paid'
    END AS payment_status,
    count(*) OVER updates AS n_updates
FROM distinct_transaction_updates
WINDOW updates AS (PARTITION BY source, transaction_id)
QUALIFY row_number() OVER (updates ORDER BY modified_date DESC NULLS LAST, update_id DESC) = 1
