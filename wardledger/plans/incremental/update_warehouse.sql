-- uses: all_transactions, distinct_transaction_updates, first_patient_keys
WITH loaded AS (
    SELECT *, procedure_code::TEXT AS code, update_id IS NOT NULL AS is_later,
        row_number() OVER (
            PARTITION BY source, transaction_id ORDER BY modified_date DESC NULLS LAST, update_id DESC NULLS LAST
        ) = 1 AS is_newest
    FROM (FROM all_transactions UNION ALL BY NAME FROM distinct_transaction_updates)
    QUALIFY is_newest OR NOT is_later
),
provider_keys AS (
    SELECT provider_id, row_number() OVER (ORDER BY bool_and(is_later), provider_id NULLS LAST) AS provider_sk
    FROM loaded
    GROUP BY provider_id
),
procedure_keys AS (
    SELECT code, row_number() OVER (ORDER BY bool_and(is_later), code NULLS LAST) AS procedure_sk
    FROM loaded
    GROUP BY code
),
date_keys AS (
    SELECT day, row_number() OVER (ORDER BY bool_and(is_later), day) AS service_date_sk
    FROM (SELECT is_later, unnest([visit_date, service_date, paid_date]) AS day FROM loaded)
    WHERE day IS NOT NULL
    GROUP BY day
)
SELECT source, transaction_id, patient_sk, provider_sk, procedure_sk, service_date_sk,
    service_date, amount, amount_type, paid_amount, claim_id, payor_id, visit_type
FROM loaded
LEFT JOIN first_patient_keys ON patient_key = lower(trim(source || '_' || patient_id, $blank))
LEFT JOIN provider_keys ON provider_keys.provider_id IS NOT DISTINCT FROM loaded.provider_id
LEFT JOIN procedure_keys ON procedure_keys.code IS NOT DISTINCT FROM loaded.code
LEFT JOIN date_keys ON day = service_date
WHERE is_newest
