-- uses: charges
WITH activity AS (
    SELECT source, provider_id, coalesce(specialization, 'Unknown') AS specialization,
        count(*) AS n_transactions,
        count(DISTINCT lower(trim(patient_id, $blank))) AS n_patients,
        sum(amount_in_cents)::BIGINT AS billed_cents,
        sum(paid_in_cents)::BIGINT AS paid_cents,
        count(*) FILTER (paid_amount = 0) / nullif(count(paid_amount), 0) AS denial_rate
    FROM charges
    LEFT JOIN providers USING (source, provider_id)
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY source, specialization ORDER BY billed_cents DESC))::INT AS billing_rank
FROM activity
