-- uses: charges
WITH calendar AS (
    SELECT unnest(['hospital_a', 'hospital_b']) AS source, range::DATE AS day
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
),
entries AS (
    SELECT source, service_date AS booked_on, sum(amount_in_cents) AS billed, 0 AS collected
    FROM charges
    GROUP BY source, service_date
    UNION ALL
    SELECT source, paid_date, 0, sum(paid_in_cents)
    FROM charges
    WHERE service_date IS NOT NULL
    GROUP BY source, paid_date
)
SELECT calendar.source, day,
    sum(if(booked_on = day, billed, 0))::BIGINT AS billed_cents,
    sum(if(booked_on = day, collected, 0))::BIGINT AS collected_cents,
    coalesce(sum(billed - collected), 0)::BIGINT AS balance_cents,
    90 * balance_cents / nullif(greatest(sum(if(booked_on > day - 90, billed, 0)), 0), 0) AS days_in_receivables
FROM calendar
LEFT JOIN entries ON entries.source = calendar.source AND booked_on <= day
GROUP BY calendar.source, day
