-- uses: charges
WITH dated AS (
    SELECT *, year(service_date)::INT AS year, quarter(service_date)::INT AS quarter,
        month(service_date)::INT AS month
    FROM charges
)
SELECT
    CASE grouping(source, year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'source' ELSE 'total'
    END AS level,
    source, year, quarter, month,
    count(*) AS n_transactions,
    count(DISTINCT patient_key) AS n_patients,
    coalesce(sum(amount), 0) AS billed,
    coalesce(sum(paid_amount), 0) AS collected,
    collected / nullif(billed, 0) AS collection_rate
FROM dated
GROUP BY ROLLUP (source, year, quarter, month)
HAVING count(*) > 0
