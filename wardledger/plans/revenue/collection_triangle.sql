-- uses: charges
WITH spread AS (
    SELECT *, date_trunc('month', service_date)::DATE AS service_month,
        if(paid_date < service_date, 0, date_diff('month', service_date, paid_date)) AS paid_after,
        unnest(range(13))::INT AS months_after
    FROM charges
    WHERE service_date IS NOT NULL
)
SELECT source, service_month, months_after,
    sum(amount_in_cents)::BIGINT AS billed_cents,
    sum(if(paid_after = months_after, paid_in_cents, 0))::BIGINT AS collected_cents,
    if(billed_cents > 0, sum(if(paid_after <= months_after, paid_in_cents, 0)) / billed_cents, NULL)
        AS cumulative_share
FROM spread
GROUP BY source, service_month, months_after
