-- uses: all_transactions
WITH mentions AS (
    SELECT update_id,
        unnest(['provider', 'procedure', 'date', 'date', 'date']) AS dimension,
        unnest([provider_id, procedure_code::TEXT, visit_date::TEXT, service_date::TEXT, paid_date::TEXT])
            AS natural_key
    FROM (FROM all_transactions UNION ALL BY NAME FROM transaction_updates)
),
members AS (
    SELECT dimension, natural_key, bool_and(update_id IS NOT NULL) AS is_new
    FROM mentions
    WHERE dimension <> 'date' OR natural_key IS NOT NULL
    GROUP BY dimension, natural_key
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY is_new, natural_key NULLS LAST) AS sk,
    natural_key, is_new
FROM members
