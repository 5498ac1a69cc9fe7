-- uses: all_transactions
SELECT procedure_code::TEXT AS procedure_code,
    count(*) FILTER (source = 'hospital_a') AS n_a,
    count(*) FILTER (source = 'hospital_b') AS n_b,
    median(amount) FILTER (source = 'hospital_a') AS median_a,
    median(amount) FILTER (source = 'hospital_b') AS median_b,
    median_b / median_a AS price_ratio
FROM all_transactions
WHERE procedure_code IS NOT NULL AND amount > 0 AND isfinite(amount)
GROUP BY procedure_code
