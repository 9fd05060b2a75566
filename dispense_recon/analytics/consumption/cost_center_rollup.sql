-- Monthly totals by cost centre and job role, with subtotals.
SELECT tenant_id, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       CASE grouping(cost_center, job_role) WHEN 0 THEN 'role' WHEN 1 THEN 'center'
            ELSE 'tenant' END AS group_level,
       cost_center, job_role,
       CAST(sum(IF(outcome = 'ENTREGUE', units, 0)) AS BIGINT) AS delivered_qty,
       CAST(sum(IF(outcome = 'NAO QUEDA', units, 0)) AS BIGINT) AS no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO POR NAO QUEDA', units, 0)) AS BIGINT)
           AS cancelled_no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO', units, 0)) AS BIGINT) AS cancelled_other_qty,
       count(DISTINCT employee_id) AS employee_count
FROM ${report_units}
GROUP BY tenant_id, month_start, ROLLUP (cost_center, job_role)
