-- One label per tenant, day and transaction.
SELECT *
FROM ${label_outcomes}
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, report_date, trans_number ORDER BY outcome IN ('ENTREGUE', 'CANCELADO')
) = 1
