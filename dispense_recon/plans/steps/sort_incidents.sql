-- Incidents numbered within their tenant and day.
SELECT *,
       row_number() OVER (PARTITION BY tenant_id, report_date ORDER BY crib, employee_id, crib_bin)
           AS position
FROM ${distinct_incidents}
