-- uses: all_transactions
WITH waits AS (
    SELECT payor_id, year(service_date)::INT AS year, count(*) AS n_payments,
        list_sort(list((paid_date - service_date)::INT)) AS lags
    FROM all_transactions
    WHERE paid_amount > 0 AND paid_date >= service_date
    GROUP BY ALL
)
SELECT payor_id, year, n_payments,
    list_avg(lags) AS mean_days,
    lags[(n_payments * 50 + 99) // 100] AS p50_days,
    lags[(n_payments * 90 + 99) // 100] AS p90_days,
    lags[(n_payments * 99 + 99) // 100] AS p99_days,
    lags[-1] AS max_days
FROM waits
