-- The differences between each day's first run and its report over all data.
WITH first_runs AS (
    SELECT run_id, report_date
    FROM ${scheduled_runs}
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY run_ts, run_id) = 1
), sent AS (
    SELECT * FROM ${sent_reports} AS s JOIN first_runs USING (run_id, report_date)
), latest AS (
    SELECT * FROM ${flow_report} AS f JOIN first_runs USING (report_date)
)
SELECT tenant_id, report_date, trans_number, run_id,
       CASE WHEN s.outcome IS NULL THEN 'added' WHEN f.outcome IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       s.outcome AS sent_outcome, s.quantity AS sent_quantity,
       f.outcome AS final_outcome, f.quantity AS final_quantity
FROM sent AS s
FULL JOIN latest AS f USING (tenant_id, report_date, trans_number, run_id)
WHERE s.outcome IS DISTINCT FROM f.outcome OR s.quantity IS DISTINCT FROM f.quantity
