-- uses: all_patients, claims_file_report
WITH counts (stage, item, n_rows) AS (
    SELECT 'patients', 'hospital_a', count(*) FROM patients_a
    UNION ALL SELECT 'patients', 'hospital_b', count(*) FROM patients_b
    UNION ALL SELECT 'transactions', 'hospital_a', count(*) FROM transactions_a
    UNION ALL SELECT 'transactions', 'hospital_b', count(*) FROM transactions_b
)
SELECT * FROM counts
UNION ALL SELECT 'union', stage, sum(n_rows)::BIGINT FROM counts GROUP BY stage
UNION ALL SELECT 'claims_file', file_name, n_records FROM claims_file_report WHERE status = 'accepted'
UNION ALL SELECT 'union', 'claims', coalesce(sum(n_records), 0)::BIGINT FROM claims_file_report
UNION ALL SELECT 'duplicates', 'patient_id', count(*) - count(DISTINCT patient_id) FROM all_patients
