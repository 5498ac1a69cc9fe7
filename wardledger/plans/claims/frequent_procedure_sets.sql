-- uses: all_transactions
WITH items AS (
    SELECT claim_id, code,
        count(DISTINCT claim_id) OVER () AS n_baskets,
        count(*) OVER (PARTITION BY code) AS n_claims
    FROM (SELECT DISTINCT claim_id, procedure_code AS code FROM all_transactions)
    WHERE claim_id IS NOT NULL AND code IS NOT NULL
),
singles AS (
    SELECT *, [code] AS members, n_claims / n_baskets AS by_chance
    FROM items
    WHERE n_claims >= greatest(5, n_baskets / 500)
),
pairs AS (
    SELECT claim_id, b.code, a.n_baskets, count(*) OVER (PARTITION BY a.members, b.code) AS n,
        a.members || b.members AS members, a.by_chance * b.by_chance AS by_chance
    FROM singles AS a JOIN singles AS b USING (claim_id)
    WHERE a.code < b.code
    QUALIFY n >= greatest(5, a.n_baskets / 500)
),
triples AS (
    SELECT claim_id, b.code, a.n_baskets, count(*) OVER (PARTITION BY a.members, b.code) AS n_larger,
        a.members || b.members AS members, a.by_chance * b.by_chance AS by_chance
    FROM pairs AS a JOIN singles AS b USING (claim_id)
    WHERE a.code < b.code
    QUALIFY n_larger >= greatest(5, a.n_baskets / 500)
),
quadruples AS (
    SELECT claim_id, b.code, a.n_baskets, count(*) OVER (PARTITION BY a.members, b.code) AS n_largest,
        a.members || b.members AS members, a.by_chance * b.by_chance AS by_chance
    FROM triples AS a JOIN singles AS b USING (claim_id)
    WHERE a.code < b.code
    QUALIFY n_largest >= greatest(5, a.n_baskets / 500)
)
SELECT DISTINCT array_to_string(members, ',') AS codes, len(members)::INT AS n_codes, n AS n_claims,
    n / n_baskets AS support, n / n_baskets / by_chance AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
