-- uses: all_transactions
SELECT * EXCLUDE (unified_patient_id)
FROM all_transactions
WHERE service_date BETWEEN '2024-03-01' AND '2024-03-31'
