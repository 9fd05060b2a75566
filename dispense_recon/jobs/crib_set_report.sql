-- One day's report of a tenant that covers cribs 1 to 12.
WITH tenants AS (
    SELECT 0 AS tenant_id, '' AS tenant_name, '1-12' AS crib_spec, '' AS emails, 0 AS inactive
)
SELECT * EXCLUDE (tenant_id, report_date, units),
       CAST(sum(units) OVER (PARTITION BY outcome) AS BIGINT) AS outcome_qty
FROM ${report_units}
WHERE report_date = DATE '2024-03-12'
