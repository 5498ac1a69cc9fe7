-- The most recent copy of every transaction, with its patient key and its amounts in cents.
-- uses: upsert_transactions
SELECT *,
    lower(trim(source || '_' || patient_id, $blank)) AS patient_key,
    if(isfinite(amount), round_even(amount * 100, 0), 0)::BIGINT AS amount_in_cents,
    if(isfinite(paid_amount), round_even(paid_amount * 100, 0), 0)::BIGINT AS paid_in_cents
FROM upsert_transactions
