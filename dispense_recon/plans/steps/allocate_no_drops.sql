-- The candidates that pending alarms take.
SELECT c.*, b.pending
FROM ${prefer_same_day} AS c
JOIN ${incident_balance} AS b USING (tenant_id, report_date, employee_id, crib_bin)
WHERE c.candidate_rank <= b.pending
