-- uses: charges
SELECT source, payor_id,
    CASE
        WHEN age IS NULL THEN 'undated'
        WHEN age > 90 THEN 'over_90'
        WHEN age > 60 THEN '61-90'
        WHEN age > 30 THEN '31-60'
        WHEN age >= 0 THEN '0-30'
        ELSE 'future'
    END AS bucket,
    count(*) AS n_open,
    sum(balance)::BIGINT AS open_cents,
    sum(balance) / sum(sum(balance)) OVER (PARTITION BY source, payor_id) AS share
FROM (SELECT *, amount_in_cents - paid_in_cents AS balance, DATE '2025-01-01' - service_date AS age FROM charges)
WHERE balance > 0
GROUP BY source, payor_id, bucket
