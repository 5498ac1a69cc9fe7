-- uses: all_transactions
SELECT row_number() OVER (ORDER BY provider_id NULLS LAST) AS provider_sk, provider_id
FROM (SELECT DISTINCT provider_id FROM all_transactions)
