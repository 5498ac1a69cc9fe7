-- Transactions with their patient key and their amounts in cents.
-- uses: all_transactions
SELECT *,
    lower(trim(unified_patient_id, $blank)) AS patient_key,
    if(isfinite(amount), round_even(amount * 100, 0), 0)::BIGINT AS amount_in_cents,
    if(isfinite(paid_amount), round_even(paid_amount * 100, 0), 0)::BIGINT AS paid_in_cents
FROM all_transactions
