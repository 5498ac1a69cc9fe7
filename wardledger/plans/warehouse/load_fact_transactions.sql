-- Storing the fact changes none of its rows.
-- uses: fact_transactions
SELECT * FROM fact_transactions
