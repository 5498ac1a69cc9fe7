WITH RECURSIVE priors AS (
    SELECT claim_id, min(prior_claim_id) AS prior FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id
),
family AS (
    SELECT claim_id, claim_id AS root_claim_id, 0 AS depth, prior IS NOT NULL AS broken
    FROM priors
    WHERE prior IS NULL OR prior NOT IN (SELECT claim_id FROM priors)
    UNION ALL
    SELECT priors.claim_id, root_claim_id, depth + 1, broken
    FROM family
    JOIN priors ON prior = family.claim_id
)
SELECT claim_id, root_claim_id, depth,
    nullif(count(root_claim_id) OVER (PARTITION BY root_claim_id), 0) AS n_family,
    broken,
    root_claim_id IS NULL AS looped
FROM priors
LEFT JOIN family USING (claim_id)
