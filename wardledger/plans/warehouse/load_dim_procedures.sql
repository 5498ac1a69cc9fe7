-- uses: all_transactions, procedure_descriptions
SELECT procedure_code,
    row_number() OVER (ORDER BY procedure_code NULLS LAST) AS procedure_sk,
    coalesce(description, 'Unknown Procedure') AS procedure_description
FROM (SELECT DISTINCT procedure_code::TEXT AS procedure_code FROM all_transactions)
LEFT JOIN procedure_descriptions ON code = procedure_code
