-- The totals of every run and active tenant.
WITH sent AS (
    SELECT *, coalesce(abs(CAST(quantity AS BIGINT)), 0) AS units FROM ${sent_reports}
), expected AS (
    SELECT run_id, tenant_id, report_date FROM ${scheduled_runs} AS r, ${active_tenants} AS t
)
SELECT run_id, tenant_id, report_date, count(outcome) AS report_rows,
       CAST(sum(IF(outcome = 'ENTREGUE', units, 0)) AS BIGINT) AS delivered_qty,
       CAST(sum(IF(outcome = 'NAO QUEDA', units, 0)) AS BIGINT) AS no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO POR NAO QUEDA', units, 0)) AS BIGINT)
           AS cancelled_no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO', units, 0)) AS BIGINT) AS cancelled_other_qty
FROM expected
LEFT JOIN sent USING (run_id, tenant_id, report_date)
GROUP BY ALL
