-- Each page's verdict without an index: the longest site rule that fits, else the longest pattern, else allow.
WITH site_rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
patterns AS (
    SELECT
        pattern,
        if(starts_with(pattern, '||'), '^([^/?]*\.)?', '')
            || replace(regexp_escape(trim(pattern, '|')), '\^', '(^|[^a-z0-9]|$)')
            || if(ends_with(pattern, '|'), '$', '') AS expression
    FROM unnest([
        '^casino^', '^casinos^', '^poker^', '^bets^', '^betting^', '||adult^', '^porn^', '^xxx^', '^cheap^pills^',
        '^viagra^', '^cialis^', '||spam^', '^link^farm^', '||ads^', '||adserver^', '/wp-admin/', '/wp-login.php^',
        '/login?', '/checkout?', '.exe|', '.apk|'
    ]) AS listed (pattern)
),
parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']))
    FROM pages
),
addresses AS (
    SELECT
        page_id,
        translate(host || path || query, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
        left(address, length(host)) AS host,
        path
    FROM parts
),
by_site AS (
    SELECT page_id, site.host || site.path AS rule, site.verdict
    FROM addresses AS page
    JOIN site_rules AS site ON ends_with('.' || page.host, '.' || site.host) AND starts_with(page.path, site.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
),
by_pattern AS (
    SELECT page_id, pattern, 'block' AS verdict
    FROM addresses ANTI JOIN by_site USING (page_id) JOIN patterns ON regexp_matches(address, expression)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern) = 1
)
SELECT page_id, host, path, rule, coalesce(by_site.verdict, by_pattern.verdict, 'allow') AS verdict, pattern
FROM addresses LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
