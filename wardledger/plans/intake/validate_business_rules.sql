-- uses: all_transactions
SELECT 'invalid_amount' AS rule, source, transaction_id, patient_id, service_date, amount
FROM all_transactions
WHERE amount <= 0
UNION ALL
SELECT 'invalid_service_date', source, transaction_id, patient_id, service_date, amount
FROM all_transactions
WHERE service_date IS NULL
