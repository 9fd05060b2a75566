-- The twenty rows with the smallest tickets per tenant and outcome.
SELECT tenant_id, report_date, trans_number, outcome,
       sha256(tenant_id || '|' || report_date || '|' || trans_number) AS ticket,
       count(*) OVER (PARTITION BY tenant_id, outcome) AS stratum_rows,
       stratum_rows / least(stratum_rows, 20) AS weight
FROM ${flow_report}
QUALIFY row_number() OVER (PARTITION BY tenant_id, outcome ORDER BY ticket) <= 20
