-- One description per stripped procedure code.
SELECT trim(cpt_code, $blank) AS code, min(description) AS description FROM procedure_lookup GROUP BY code
