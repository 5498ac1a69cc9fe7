-- The claims fact of a first load, with the columns of the known headings.
-- uses: claim_records, first_patient_keys, load_dim_date
WITH parsed AS (
    SELECT *,
        [
            try_strptime(
                regexp_extract(trim(text, $blank), '^(\d{4}-\d\d-\d\d)([ T]|$)', 1)
                    || regexp_extract(trim(text, $blank), '^\d\d/\d\d/\d{4}$'),
                ['%Y-%m-%d', '%m/%d/%Y']
            )::DATE
            FOR text IN [service_date, paid_date]
        ] AS days
    FROM claim_records
),
typed AS (
    SELECT * EXCLUDE (days) REPLACE (days[1] AS service_date, days[2] AS paid_date),
        source || '_' || patient_id AS unified_patient_id
    FROM parsed
)
SELECT
    row_number() OVER (
        ORDER BY source, claim_id, patient_id, service_date, paid_date, claim_amount, file_name,
            batch_no NULLS FIRST, claim_date NULLS FIRST, claim_status NULLS FIRST, encounter_id NULLS FIRST,
            paid_amount NULLS FIRST, payor_id NULLS FIRST, remark NULLS FIRST
    ) AS claim_sk,
    typed.*, patient_sk, served.date_sk AS service_date_sk, paid.date_sk AS paid_date_sk
FROM typed
LEFT JOIN first_patient_keys ON patient_key = lower(trim(unified_patient_id, $blank))
LEFT JOIN load_dim_date AS served ON served.date = service_date
LEFT JOIN load_dim_date AS paid ON paid.date = paid_date
