-- The four sets of labelled transactions. Only delivered issues and no-drops overlap.
SELECT tenant_id, report_date, trans_number, 'ENTREGUE' AS outcome FROM ${open_issues}
UNION ALL
SELECT tenant_id, report_date, trans_number, 'NAO QUEDA' FROM ${allocate_no_drops}
UNION ALL
SELECT tenant_id, report_date, trans_number, 'CANCELADO POR NAO QUEDA'
FROM ${join_explained_cancels}
UNION ALL
SELECT tenant_id, report_date, trans_number, 'CANCELADO' FROM ${anti_join_other_cancels}
