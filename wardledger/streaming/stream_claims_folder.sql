-- uses: claim_fact_rows
SELECT file_name, source, count(*) AS n_rows, count(DISTINCT claim_id) AS n_claims,
    count(service_date) AS n_dated, count(patient_sk) AS n_known
FROM claim_fact_rows
GROUP BY file_name, source
