WITH rules(domain, section, decision) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || section AS rule, coalesce(decision, 'allow') AS verdict,
    false AS listed
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, section)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || section) DESC) = 1
