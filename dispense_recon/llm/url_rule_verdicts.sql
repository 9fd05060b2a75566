-- Each page's host and path, with the longest rule that fits and that rule's verdict.
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), rests AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN url[instr(url, '://') + 3:] ELSE '' END AS rest
    FROM pages
), parsed AS (
    SELECT page_id, split_part(split_part(rest, '#', 1), '?', 1) AS place,
           translate(split_part(place, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           place[length(host) + 1:] AS path
    FROM rests
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parsed AS p
LEFT JOIN rules AS r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
