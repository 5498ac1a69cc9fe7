-- uses: all_transactions
SELECT source, transaction_id,
    first_value(transaction_id) OVER (alike ORDER BY insert_date NULLS LAST, transaction_id) AS original_id,
    amount,
    count(*) OVER alike AS n_alike
FROM all_transactions
WHERE amount > 0 AND encounter_id IS NOT NULL AND patient_id IS NOT NULL
    AND service_date IS NOT NULL AND procedure_code IS NOT NULL
WINDOW alike AS (
    PARTITION BY source, encounter_id, lower(trim(patient_id, $blank)), service_date, procedure_code, amount
)
QUALIFY transaction_id <> original_id
