-- For pages whose only aliases are their addresses without a mirror prefix and a tracking parameter.
WITH rules (verdict, domain, prefix) AS (VALUES
    ('allow', 'org', '/'),
    ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'),
    ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path AS path,
        host || path || part.query AS address, regexp_replace(address, '^(www|m)\.|\?utm_\w+=[^&]*$', '', 'g') AS plain
    FROM (
        SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
        FROM pages
    )
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
    NULL::VARCHAR AS alias_rule,
    min(least(address, plain)) FILTER (address <> plain) OVER (PARTITION BY plain) AS alias_group
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY 1 = row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC)
