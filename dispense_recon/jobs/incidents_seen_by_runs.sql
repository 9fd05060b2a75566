-- Each run's incidents per tenant, from the alarms received by its time.
SELECT r.run_id, t.tenant_id, a.employee_id, a.crib_bin, count(*) AS alarms
FROM ${alarm_extract} AS a
JOIN ${scheduled_runs} AS r ON r.report_date = a.report_date AND a.received_ts <= r.run_ts
JOIN ${active_tenants} AS t ON a.crib BETWEEN t.first_crib AND t.last_crib
GROUP BY ALL
