-- uses: dated_visits
WITH assigned AS (
    SELECT *, date_trunc('month', min(encounter_date) OVER (PARTITION BY patient_key))::DATE AS cohort_month
    FROM dated_visits
),
cohorts AS (SELECT cohort_month, count(DISTINCT patient_key) AS n_cohort FROM assigned GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, encounter_date)::INT AS months_after,
    count(DISTINCT patient_key) AS n_active, n_cohort, n_active / n_cohort AS return_rate
FROM assigned
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_after, n_cohort
