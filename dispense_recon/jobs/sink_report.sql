-- The size of each stored report.
SELECT tenant_id, report_date, count(*) AS report_rows FROM ${flow_report} GROUP BY ALL
