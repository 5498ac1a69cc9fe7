-- Both hospitals' transactions, with NaN as null.
SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(paid_amount), NULL, paid_amount) AS paid_amount
    ),
    source || '_' || patient_id AS unified_patient_id
FROM (
    SELECT *, 'hospital_a' AS source FROM transactions_a
    UNION ALL
    SELECT *, 'hospital_b' FROM transactions_b
)
