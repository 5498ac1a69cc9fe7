-- uses: dated_visits
WITH admissions AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY patient_key ORDER BY encounter_date
            RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 30 DAY FOLLOWING
        ) AS n_later
    FROM dated_visits
    WHERE lower(trim(encounter_type, $blank)) = 'inpatient'
)
SELECT source, department_id, date_trunc('quarter', encounter_date)::DATE AS quarter_start,
    count(*) AS n_admissions,
    count(*) FILTER (n_later > 0) AS n_readmitted,
    n_readmitted / n_admissions AS readmission_rate
FROM admissions
GROUP BY source, department_id, quarter_start
