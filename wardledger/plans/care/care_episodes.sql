-- uses: dated_visits, charges
WITH spaced AS (
    SELECT *, encounter_date - lag(encounter_date) OVER (PARTITION BY patient_key ORDER BY encounter_date) AS gap
    FROM dated_visits
),
numbered AS (
    SELECT *, sum(if(gap <= 30, 0, 1)) OVER (PARTITION BY patient_key ORDER BY encounter_date) AS episode
    FROM spaced
)
SELECT numbered.patient_key, episode::INT AS episode_no,
    min(encounter_date) AS start_date, max(encounter_date) AS end_date,
    count(DISTINCT (source, encounter_id)) AS n_encounters,
    coalesce(sum(amount_in_cents), 0)::BIGINT AS billed_cents
FROM numbered
LEFT JOIN charges USING (source, encounter_id)
GROUP BY ALL
