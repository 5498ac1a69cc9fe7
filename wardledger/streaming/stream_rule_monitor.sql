-- uses: distinct_transaction_updates
WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(extracted_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM distinct_transaction_updates
)
SELECT source, window_start,
    count(*) AS n_updates,
    count(*) FILTER (amount <= 0) AS n_invalid_amount,
    count(*) FILTER (service_date IS NULL) AS n_invalid_date,
    count(*) FILTER (paid_amount = 0) AS n_denied,
    count(*) FILTER (amount <= 0 OR service_date IS NULL) / count(*) AS invalid_share
FROM windowed
GROUP BY source, window_start
