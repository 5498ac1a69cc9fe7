-- uses: all_transactions
SELECT source, transaction_id, procedure_code::TEXT AS procedure_code, amount,
    quantile_disc(amount, 0.5) OVER peers AS median_amount,
    count(*) OVER peers AS n_peers
FROM all_transactions
WHERE procedure_code IS NOT NULL AND amount > 0 AND isfinite(amount)
WINDOW peers AS (PARTITION BY source, procedure_code)
QUALIFY amount > 5 * median_amount
