-- uses: latest_claim_state
WITH originals AS (
    SELECT claim_id, min(payor_id) AS payor_id FROM claims GROUP BY claim_id HAVING count(prior_claim_id) = 0
)
SELECT payor_id,
    count(*) AS n_claims,
    count(*) FILTER (status IN ('paid', 'partial')) AS n_accepted,
    count(*) FILTER (status = 'denied') AS n_denied,
    count(*) FILTER (
        status = 'denied' AND claim_id IN (SELECT prior_claim_id FROM claims WHERE claim_id IS NOT NULL)
    ) AS n_resubmitted,
    n_accepted / nullif(n_accepted + n_denied, 0) AS first_pass_rate
FROM originals
JOIN latest_claim_state USING (claim_id)
GROUP BY payor_id
