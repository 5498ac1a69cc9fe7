-- uses: claim_reports
SELECT DISTINCT source, encounter_id, claim_id, claim_day AS claim_date, encounter_date,
    (claim_day - encounter_date)::INT AS days_to_file
FROM claim_reports
JOIN encounters USING (source, encounter_id)
WHERE claim_id IS NOT NULL AND days_to_file BETWEEN 0 AND 30
