-- Totals that differ between the legacy layout and the current one.
WITH legacy AS (
    SELECT tenant_id, report_date, outcome, sum(abs(CAST(quantity AS BIGINT))) AS qty
    FROM ${legacy_flow_report}
    GROUP BY ALL
), present AS (
    SELECT tenant_id, report_date, outcome, sum(units) AS qty FROM ${report_units} GROUP BY ALL
)
SELECT tenant_id, report_date, outcome,
       CAST(coalesce(legacy.qty, 0) AS BIGINT) AS legacy_qty,
       CAST(coalesce(present.qty, 0) AS BIGINT) AS current_qty
FROM legacy
FULL JOIN present USING (tenant_id, report_date, outcome)
WHERE legacy_qty <> current_qty
