-- uses: charges, claim_reports
WITH billed AS (
    SELECT source, encounter_id, count(*) AS n, sum(amount_in_cents) AS billed, sum(paid_in_cents) AS paid,
        bool_and(paid_amount IS NOT NULL) AS is_settled,
        min(insert_date) AS charged_on,
        min(paid_date) FILTER (paid_in_cents > 0) AS paid_on
    FROM charges
    GROUP BY source, encounter_id
),
filed AS (
    SELECT source, encounter_id, count(DISTINCT claim_id) AS n, min(claim_day) AS filed_on
    FROM claim_reports
    WHERE claim_id IS NOT NULL
    GROUP BY source, encounter_id
)
SELECT source, encounter_id, encounter_date,
    coalesce(billed.n, 0) AS n_charges,
    coalesce(filed.n, 0) AS n_claims,
    coalesce(billed.billed, 0)::BIGINT AS billed_cents,
    coalesce(paid, 0)::BIGINT AS paid_cents,
    charged_on, filed_on, paid_on,
    (paid_on - encounter_date)::INT AS days_to_cash,
    CASE
        WHEN billed.n IS NULL THEN 'unbilled'
        WHEN is_settled THEN 'settled'
        WHEN filed.n IS NULL THEN 'unclaimed'
        ELSE 'awaiting_payment'
    END AS stage
FROM encounters
LEFT JOIN billed USING (source, encounter_id)
LEFT JOIN filed USING (source, encounter_id)
