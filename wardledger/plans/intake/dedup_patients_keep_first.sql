-- uses: all_patients
SELECT *, count(*) OVER (PARTITION BY patient_id) - 1 AS n_dropped
FROM all_patients
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY source) = 1
