-- Totals by month of the transaction, each transaction once.
WITH once AS (
    SELECT *
    FROM ${report_units}
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, trans_number ORDER BY outcome IN ('ENTREGUE', 'CANCELADO')
    ) = 1
)
SELECT tenant_id, CAST(date_trunc('month', trans_ts) AS DATE) AS month_start,
       count(*) AS transaction_count,
       CAST(sum(IF(outcome = 'ENTREGUE', units, 0)) AS BIGINT) AS delivered_qty,
       CAST(sum(IF(outcome = 'NAO QUEDA', units, 0)) AS BIGINT) AS no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO POR NAO QUEDA', units, 0)) AS BIGINT)
           AS cancelled_no_drop_qty,
       CAST(sum(IF(outcome = 'CANCELADO', units, 0)) AS BIGINT) AS cancelled_other_qty
FROM once
GROUP BY ALL
