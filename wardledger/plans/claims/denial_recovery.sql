-- uses: claim_resubmission_chains, latest_claim_state
WITH members AS (
    SELECT claim_id, root_claim_id, depth, broken, status,
        if(isfinite(claim_amount), round_even(claim_amount * 100, 0), 0)::BIGINT AS claimed,
        if(isfinite(paid_amount), round_even(paid_amount * 100, 0), 0)::BIGINT AS paid
    FROM claim_resubmission_chains
    JOIN latest_claim_state USING (claim_id)
),
attempts AS (
    SELECT root_claim_id AS claim_id, count(*) AS n, sum(paid) FILTER (status IN ('paid', 'partial')) AS recovered
    FROM members
    WHERE depth > 0
    GROUP BY root_claim_id
)
SELECT payor_id,
    count(*) AS n_denied,
    count(n) AS n_pursued,
    count(recovered) AS n_recovered,
    coalesce(sum(n), 0)::BIGINT AS n_resubmissions,
    sum(claimed)::BIGINT AS denied_cents,
    coalesce(sum(recovered), 0)::BIGINT AS recovered_cents,
    n_recovered / nullif(n_pursued, 0) AS success_rate
FROM members
JOIN (SELECT claim_id, min(payor_id) AS payor_id FROM claims GROUP BY claim_id) USING (claim_id)
LEFT JOIN attempts USING (claim_id)
WHERE depth = 0 AND NOT broken AND status = 'denied'
GROUP BY payor_id
