-- The report, numbered in the order in which a tenant's file for a day lists it.
SELECT tenant_id, report_date,
       row_number() OVER (
           PARTITION BY tenant_id, report_date
           ORDER BY list_position(
                        ['ENTREGUE', 'NAO QUEDA', 'CANCELADO POR NAO QUEDA', 'CANCELADO'], outcome
                    ),
                    trans_ts, trans_number
       ) AS line_number,
       * EXCLUDE (tenant_id, report_date)
FROM ${flow_report}
