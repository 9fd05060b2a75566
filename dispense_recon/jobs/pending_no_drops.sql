-- The chosen issues, with their incident's pending alarms.
SELECT e.tenant_id, e.report_date, s.*, b.pending
FROM ${match_evidence} AS e
JOIN ${incident_balance} AS b USING (tenant_id, report_date, employee_id, crib_bin)
JOIN ${shown_ledger} AS s ON s.trans_number = e.trans_number
WHERE e.verdict = 'chosen'
