-- Alarms with the active tenants that cover them.
SELECT t.tenant_id, a.report_date, a.employee_id, a.crib_bin, a.crib, a.event_ts
FROM ${alarm_extract} AS a
JOIN ${active_tenants} AS t ON a.crib BETWEEN t.first_crib AND t.last_crib
