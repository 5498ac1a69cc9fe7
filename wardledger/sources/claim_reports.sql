-- The claims archive with NaN as null, each report's hospital and status, and its three dates as days.
WITH parsed AS (
    SELECT * REPLACE (
            if(isnan(claim_amount), NULL, claim_amount) AS claim_amount,
            if(isnan(paid_amount), NULL, paid_amount) AS paid_amount
        ),
        [
            try_strptime(
                regexp_extract(trim(text, $blank), '^(\d{4}-\d\d-\d\d)([ T]|$)', 1)
                    || regexp_extract(trim(text, $blank), '^\d\d/\d\d/\d{4}$'),
                ['%Y-%m-%d', '%m/%d/%Y']
            )::DATE
            FOR text IN [service_date, claim_date, paid_date]
        ] AS days
    FROM claims
)
SELECT * EXCLUDE (days),
    [name FOR name IN ['hospital_a', 'hospital_b'] IF contains(lower(file_name), name)][1] AS source,
    lower(trim(claim_status, $blank)) AS status,
    days[1] AS service_day,
    days[2] AS claim_day,
    days[3] AS paid_day
FROM parsed
