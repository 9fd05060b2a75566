-- The report under its display headers.
SELECT report_date, tenant_id, trans_number AS transnumber, crib, bin, item,
       employee_id AS employee, trans_ts AS "Transdate", quantity, trans_type AS "TypeDescription",
       cost_center AS "Centro de Custo", job_role AS "Função", bin_qty AS "Binquantity",
       outcome AS resultado
FROM ${flow_report}
