-- Chains walked link by link from their ends; what is never reached leads into a cycle.
WITH RECURSIVE nodes AS ${current_transactions},
reached AS (
    SELECT trans_number, IF(related_key IS NULL, 'root', 'dangling') AS ending,
           trans_number AS root_number, CAST(0 AS BIGINT) AS hops
    FROM nodes
    WHERE related_key IS NULL OR related_key NOT IN (SELECT trans_number FROM nodes)
    UNION ALL
    SELECT n.trans_number, r.ending, r.root_number, r.hops + 1
    FROM reached AS r
    JOIN nodes AS n ON n.related_key = r.trans_number
)
SELECT trans_number, coalesce(ending, 'cycle') AS ending, root_number, hops
FROM nodes
LEFT JOIN reached USING (trans_number)
WHERE related_key IS NOT NULL
