-- uses: charges
WITH ranked AS (
    SELECT sum(amount_in_cents)::BIGINT AS spend,
        1 + 10 * (row_number() OVER (ORDER BY spend DESC, patient_key) - 1) // count(*) OVER () AS tenth
    FROM charges
    WHERE patient_id IS NOT NULL
    GROUP BY patient_key
)
SELECT tenth::INT AS decile, count(*) AS n_patients, min(spend) AS min_cents, max(spend) AS max_cents,
    sum(spend)::BIGINT AS billed_cents,
    sum(sum(spend)) OVER (ORDER BY tenth) / nullif(sum(sum(spend)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY tenth
