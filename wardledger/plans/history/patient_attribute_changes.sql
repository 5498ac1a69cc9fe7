-- uses: keyed_history
WITH cells AS (
    SELECT patient_sk, patient_key, effective_date,
        unnest(['first_name', 'last_name', 'middle_name', 'ssn', 'phone_number', 'gender', 'dob', 'address'])
            AS attribute,
        unnest([first_name, last_name, middle_name, ssn, phone_number, gender, dob::TEXT, address]) AS value,
        unnest(tracked) AS compared
    FROM keyed_history
)
SELECT patient_sk, attribute, patient_key, effective_date AS changed_at,
    lag(value) OVER in_order AS old_value, value AS new_value
FROM cells
WINDOW in_order AS (PARTITION BY patient_key, attribute ORDER BY effective_date NULLS FIRST, patient_sk)
QUALIFY row_number() OVER in_order > 1 AND compared IS DISTINCT FROM lag(compared) OVER in_order
