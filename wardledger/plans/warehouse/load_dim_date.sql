-- uses: all_transactions
SELECT row_number() OVER (ORDER BY date) AS date_sk, date,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    quarter(date)::INT AS quarter, (isodow(date) - 1)::INT AS day_of_week
FROM (SELECT DISTINCT unnest([visit_date, service_date, paid_date]) AS date FROM all_transactions)
WHERE date IS NOT NULL
