-- Cancellations per incident.
SELECT tenant_id, report_date, employee_id, crib_bin, cancels FROM ${incident_balance}
