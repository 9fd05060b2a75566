-- Overlapping active tenants, with the report rows that both get.
WITH report AS ${report_units},
shared AS (
    SELECT a.tenant_id AS tenant_a, b.tenant_id AS tenant_b, count(*) AS n, sum(a.units) AS qty
    FROM report AS a
    JOIN report AS b USING (report_date, trans_number)
    GROUP BY ALL
)
SELECT a.tenant_id AS tenant_a, b.tenant_id AS tenant_b,
       greatest(a.first_crib, b.first_crib) AS first_crib,
       least(a.last_crib, b.last_crib) AS last_crib,
       coalesce(s.n, 0) AS shared_rows, CAST(coalesce(s.qty, 0) AS BIGINT) AS shared_qty
FROM ${active_tenants} AS a
JOIN ${active_tenants} AS b
    ON a.tenant_id < b.tenant_id AND a.first_crib <= b.last_crib AND b.first_crib <= a.last_crib
LEFT JOIN shared AS s ON s.tenant_a = a.tenant_id AND s.tenant_b = b.tenant_id
