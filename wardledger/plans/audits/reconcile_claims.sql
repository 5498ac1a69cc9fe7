-- uses: charges
WITH charged AS (
    SELECT claim_id, count(*) AS n_charges, sum(amount_in_cents)::BIGINT AS charged_cents
    FROM charges
    GROUP BY claim_id
),
claimed AS (
    SELECT claim_id, if(isfinite(claim_amount), round_even(claim_amount * 100, 0), 0)::BIGINT AS claimed_cents
    FROM claims
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, claimed_cents DESC) = 1
)
SELECT claim_id, coalesce(n_charges, 0) AS n_charges, charged_cents, claimed_cents,
    claimed_cents - charged_cents AS difference_cents,
    CASE
        WHEN claimed_cents IS NULL THEN 'not_claimed'
        WHEN charged_cents IS NULL THEN 'no_charges'
        WHEN difference_cents = 0 THEN 'agreed'
        ELSE 'differs'
    END AS outcome
FROM charged
FULL JOIN claimed USING (claim_id)
WHERE claim_id IS NOT NULL
