-- Issues per tenant, employee and week.
WITH weeks AS (
    SELECT tenant_id, employee_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
           CAST(sum(IF(outcome = 'ENTREGUE', units, 0)) AS BIGINT) AS delivered_qty,
           CAST(sum(IF(outcome = 'NAO QUEDA', units, 0)) AS BIGINT) AS no_drop_qty,
           count(DISTINCT item) FILTER (outcome = 'ENTREGUE') AS distinct_items,
           count(DISTINCT report_date) FILTER (outcome = 'ENTREGUE') AS active_days
    FROM ${report_units}
    WHERE outcome IN ('ENTREGUE', 'NAO QUEDA')
    GROUP BY ALL
)
SELECT w.*, coalesce(p.delivered_qty, 0) AS previous_week_qty
FROM weeks AS w
LEFT JOIN weeks AS p
    ON p.tenant_id = w.tenant_id AND p.employee_id = w.employee_id
   AND p.week_start = w.week_start - 7
