-- The alarms of each active tenant, counted per day, employee and bin.
SELECT t.tenant_id, a.report_date, a.employee_id, a.crib_bin, a.crib, count(*) AS alarms,
       min(a.event_ts) AS first_ts, max(a.event_ts) AS last_ts
FROM ${alarm_extract} AS a
JOIN ${active_tenants} AS t ON a.crib BETWEEN t.first_crib AND t.last_crib
GROUP BY ALL
