-- uses: keyed_history
WITH sequenced AS (
    SELECT *,
        effective_date IS NOT NULL AND expiry_date IS NOT NULL AS dated,
        lag(expiry_date) OVER (
            PARTITION BY patient_key, dated ORDER BY effective_date, expiry_date, patient_sk
        ) AS previous_end
    FROM keyed_history
),
counted AS (
    SELECT patient_key,
        if(count(*) FILTER (is_current) > 1, count(*) FILTER (is_current), 0) AS many_current,
        if(count(*) FILTER (is_current) = 0, count(*), 0) AS no_current,
        count(*) - count(DISTINCT coalesce(version, 1)) AS repeated_version,
        count(*) FILTER (NOT dated) AS missing_dates,
        count(*) FILTER (dated AND effective_date > previous_end) AS gap,
        count(*) FILTER (dated AND effective_date < previous_end) AS overlap
    FROM sequenced
    GROUP BY patient_key
)
SELECT * FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (patient_key)) INTO NAME fault VALUE n) WHERE n > 0
