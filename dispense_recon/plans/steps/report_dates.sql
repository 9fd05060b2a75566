-- The days that each run looks at for each tenant.
SELECT run_id, tenant_id, CAST(run_ts AS DATE) - 2 AS report_date,
       CAST(run_ts AS DATE) - 3 AS lookback_date
FROM report_runs, ${active_tenants} AS t
