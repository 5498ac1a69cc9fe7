-- No charge leaves the sources between the load and the audit, so none is surplus.
-- uses: all_transactions, distinct_transaction_updates, first_patient_keys
WITH copies AS (
    SELECT *, lower(trim(source || '_' || patient_id, $blank)) AS account,
        [
            provider_id, procedure_code::TEXT, service_date::TEXT, (amount + 0)::TEXT, amount_type,
            (paid_amount + 0)::TEXT, claim_id, payor_id, visit_type
        ] AS others
    FROM (FROM all_transactions UNION ALL BY NAME FROM distinct_transaction_updates)
),
stored AS (
    SELECT source, transaction_id, amount, list_prepend(patient_key, others) AS fields
    FROM copies
    LEFT JOIN first_patient_keys ON patient_key = account
    WHERE update_id IS NULL
),
present AS (
    SELECT source, transaction_id, amount, list_prepend(account, others) AS fields
    FROM copies
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, transaction_id ORDER BY modified_date DESC NULLS LAST, update_id DESC NULLS LAST
    )
)
SELECT source, transaction_id,
    unnest(if(stored.fields IS NULL, ['missing'], list_filter(
        [
            'patient_key', 'provider_id', 'procedure_code', 'service_date', 'amount', 'amount_type',
            'paid_amount', 'claim_id', 'payor_id', 'visit_type'
        ],
        lambda name, i: stored.fields[i] IS DISTINCT FROM present.fields[i]
    ))) AS finding,
    stored.amount AS stored_amount,
    present.amount AS source_amount
FROM present
LEFT JOIN stored USING (source, transaction_id)
