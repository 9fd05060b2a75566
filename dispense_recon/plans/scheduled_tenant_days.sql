-- Every active tenant with every day that some run reports.
SELECT DISTINCT tenant_id, report_date FROM ${active_tenants} AS t, ${scheduled_runs} AS r
