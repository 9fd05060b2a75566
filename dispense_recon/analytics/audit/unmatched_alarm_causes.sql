-- Incidents with unmatched alarms, and the first cause that applies.
SELECT b.tenant_id, b.report_date, b.employee_id, b.crib_bin, b.unmatched,
       CASE WHEN b.employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee'
            WHEN b.crib_bin NOT IN (SELECT crib_bin FROM stations) THEN 'unknown_station'
            WHEN b.candidates >= 1 THEN 'too_few_issues'
            WHEN count(t.trans_number) > count(i.item) THEN 'unknown_item'
            WHEN count(t.status) > 0 THEN 'issue_closed'
            ELSE 'no_issue' END AS cause
FROM ${incident_balance} AS b
LEFT JOIN ${current_transactions} AS t
    ON t.issued_to = b.employee_id AND t.crib_bin = b.crib_bin AND t.trans_type = 'ISSUE'
   AND t.trans_ts >= b.report_date - INTERVAL 2 HOUR AND t.trans_ts < b.report_date + 1
LEFT JOIN (SELECT DISTINCT item FROM inventory) AS i ON i.item = t.item
WHERE b.unmatched >= 1
GROUP BY b.tenant_id, b.report_date, b.employee_id, b.crib_bin, b.unmatched, b.candidates
