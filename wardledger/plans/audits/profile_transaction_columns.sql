-- uses: all_transactions
WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (unified_patient_id))::TEXT
    FROM (
        SELECT * REPLACE (if(amount = 0, 0, amount) AS amount, if(paid_amount = 0, 0, paid_amount) AS paid_amount)
        FROM all_transactions
    )
),
tallies AS (
    SELECT source, column_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source))))
    GROUP BY ALL
    UNION ALL
    SELECT unnest(['hospital_a', 'hospital_b']), column_name, NULL, 0 FROM (DESCRIBE transactions_a)
)
SELECT source, column_name,
    sum(n)::BIGINT AS n_rows,
    sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
    count(value) AS n_distinct,
    max(if(value IS NULL, 0, n)) AS top_count,
    sum(if(value <> trim(value, $blank), n, 0))::BIGINT AS n_padded
FROM tallies
GROUP BY source, column_name
