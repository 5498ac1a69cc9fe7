-- uses: keyed_history
WITH marked AS (
    SELECT *,
        row_number() OVER in_order AS position,
        effective_date = lag(expiry_date) OVER in_order
            AND tracked IS NOT DISTINCT FROM lag(tracked) OVER in_order AS continues
    FROM keyed_history
    WINDOW in_order AS (PARTITION BY patient_key ORDER BY effective_date NULLS FIRST, patient_sk)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY patient_key ORDER BY position) AS run
    FROM marked
)
SELECT patient_sk, patient_key,
    first_value(patient_sk) OVER whole_run AS kept_sk,
    run::INT AS version,
    first_value(effective_date) OVER whole_run AS effective_date,
    last_value(expiry_date) OVER whole_run AS expiry_date,
    coalesce(last_value(is_current) OVER whole_run, false) AS is_current
FROM numbered
WINDOW whole_run AS (
    PARTITION BY patient_key, run ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
