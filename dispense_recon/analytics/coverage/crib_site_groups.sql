-- Cribs grouped by the transitive closure of their shared regular employees.
WITH RECURSIVE visits AS (
    SELECT employee_id, crib, count(*) AS issues
    FROM ${ledger_build}
    WHERE trans_type = 'ISSUE' AND crib IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.crib, b.crib AS neighbour
    FROM visits AS a
    JOIN visits AS b USING (employee_id)
    WHERE a.issues >= 3 AND b.issues >= 3
), reachable AS (
    SELECT crib, crib AS other FROM visits
    UNION
    SELECT r.crib, l.neighbour FROM reachable AS r JOIN links AS l ON l.crib = r.other
)
SELECT crib, min(other) AS site_id, count(DISTINCT other) AS site_cribs,
       count(DISTINCT tenant_id) AS site_tenants
FROM reachable
LEFT JOIN ${active_tenants} AS t ON other BETWEEN t.first_crib AND t.last_crib
GROUP BY crib
