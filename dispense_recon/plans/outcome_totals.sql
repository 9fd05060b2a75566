-- The four totals of each tenant's day.
SELECT tenant_id, report_date,
       CAST(sum(IF(outcome = 'ENTREGUE', units, 0)) AS BIGINT) AS delivered_qty,
       CAST(sum(IF(outcome = 'NAO QUEDA', units, 0)) AS BIGINT) AS no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO POR NAO QUEDA', units, 0)) AS BIGINT)
           AS cancelled_no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO', units, 0)) AS BIGINT) AS cancelled_other_qty
FROM ${report_units} AS r
FULL JOIN ${scheduled_tenant_days} AS d USING (tenant_id, report_date)
GROUP BY ALL
