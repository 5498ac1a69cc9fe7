-- uses: charges, procedure_descriptions
WITH ranked AS (
    SELECT source, dept_id, procedure_code, count(*) AS n_transactions,
        sum(amount_in_cents)::BIGINT AS billed_cents,
        row_number() OVER (PARTITION BY source, dept_id ORDER BY billed_cents DESC, procedure_code) AS place
    FROM charges
    WHERE dept_id IS NOT NULL AND procedure_code IS NOT NULL
    GROUP BY source, dept_id, procedure_code
)
SELECT source, dept_id, place::INT AS place, procedure_code::TEXT AS procedure_code,
    coalesce(description, 'Unknown Procedure') AS procedure_description, n_transactions, billed_cents
FROM ranked
LEFT JOIN procedure_descriptions ON code = procedure_code::TEXT
WHERE place <= 5
