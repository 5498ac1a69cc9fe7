-- uses: charges
SELECT source, transaction_id, patient_key,
    row_number() OVER entries AS entry_no,
    service_date,
    amount_in_cents - paid_in_cents AS open_cents,
    (sum(amount_in_cents - paid_in_cents) OVER entries)::BIGINT AS balance_cents
FROM charges
WHERE patient_id IS NOT NULL
WINDOW entries AS (PARTITION BY patient_key ORDER BY service_date NULLS LAST, transaction_id)
