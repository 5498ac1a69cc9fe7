-- The transaction feed with each delivered row once and NaN as null.
SELECT DISTINCT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(paid_amount), NULL, paid_amount) AS paid_amount
    )
FROM transaction_updates
