-- Pending alarms per incident.
SELECT tenant_id, report_date, employee_id, crib_bin, alarms, cancels, pending
FROM ${incident_balance}
