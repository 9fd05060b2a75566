-- Transactions that a tenant's reports list on more than one date.
SELECT tenant_id, trans_number,
       min(report_date) AS first_date, arg_min(outcome, report_date) AS first_outcome,
       max(report_date) AS last_date, arg_max(outcome, report_date) AS last_outcome,
       max(units) AS units
FROM ${report_units}
GROUP BY ALL
HAVING count(*) > 1
