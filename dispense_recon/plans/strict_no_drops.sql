-- The chosen issues of incidents that have a candidate for every pending alarm.
SELECT e.* EXCLUDE (verdict), b.pending
FROM ${match_evidence} AS e
JOIN ${incident_balance} AS b USING (tenant_id, report_date, employee_id, crib_bin)
WHERE e.verdict = 'chosen' AND b.candidates >= b.pending
