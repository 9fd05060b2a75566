-- Totals per tenant, day and item.
SELECT tenant_id, report_date, item,
       CAST(sum(IF(outcome = 'ENTREGUE', units, 0)) AS BIGINT) AS delivered_qty,
       CAST(sum(IF(outcome = 'NAO QUEDA', units, 0)) AS BIGINT) AS no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO POR NAO QUEDA', units, 0)) AS BIGINT)
           AS cancelled_no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO', units, 0)) AS BIGINT) AS cancelled_other_qty,
       count(DISTINCT employee_id) FILTER (outcome = 'ENTREGUE') AS employees_served
FROM ${report_units}
GROUP BY ALL
