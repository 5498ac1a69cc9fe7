-- Each patient key's current row in the stored history.
-- uses: keyed_history
SELECT * REPLACE (coalesce(version, 1) AS version)
FROM keyed_history
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY coalesce(version, 1) DESC, patient_sk DESC) = 1
