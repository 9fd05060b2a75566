-- Every active tenant's totals for the days that no run reports.
WITH runs AS ${scheduled_runs},
missed AS (
    SELECT d.report_date, min(r.run_ts) AS resumed_ts
    FROM ${scheduled_period} AS d
    JOIN runs AS r ON r.report_date > d.report_date
    WHERE d.report_date NOT IN (SELECT report_date FROM runs)
    GROUP BY ALL
), expected AS (
    SELECT tenant_id, report_date, resumed_ts FROM missed, ${active_tenants} AS t
)
SELECT tenant_id, report_date, resumed_ts, count(outcome) AS report_rows,
       CAST(sum(IF(outcome = 'ENTREGUE', units, 0)) AS BIGINT) AS delivered_qty,
       CAST(sum(IF(outcome = 'NAO QUEDA', units, 0)) AS BIGINT) AS no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO POR NAO QUEDA', units, 0)) AS BIGINT)
           AS cancelled_no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO', units, 0)) AS BIGINT) AS cancelled_other_qty
FROM expected
LEFT JOIN ${report_units} AS r USING (tenant_id, report_date)
GROUP BY ALL
