-- Every crib number of every active tenant.
WITH cribs AS (
    SELECT tenant_id, unnest(generate_series(first_crib, last_crib)) AS crib FROM ${active_tenants}
)
SELECT tenant_id, crib,
       (SELECT count(DISTINCT s.crib_bin) FROM stations AS s WHERE s.crib = c.crib) AS bins,
       count(*) OVER (PARTITION BY crib) AS covering_tenants
FROM cribs AS c
