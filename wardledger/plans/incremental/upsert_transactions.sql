-- uses: all_transactions, distinct_transaction_updates
SELECT source, transaction_id, patient_id, service_date, paid_date, amount, paid_amount, modified_date, update_id,
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN bool_or(update_id IS NULL) OVER copies THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (FROM all_transactions UNION ALL BY NAME FROM distinct_transaction_updates)
WINDOW copies AS (PARTITION BY source, transaction_id)
QUALIFY row_number() OVER (copies ORDER BY modified_date DESC NULLS LAST, update_id DESC NULLS LAST) = 1
