-- Pending no-drops, each at its first report date, by age at the latest run.
WITH backlog AS (
    SELECT *, (SELECT CAST(max(run_ts) AS DATE) FROM report_runs) - report_date AS age
    FROM ${pending_no_drops}
    QUALIFY row_number() OVER (PARTITION BY tenant_id, trans_number ORDER BY report_date) = 1
)
SELECT tenant_id, cost_center,
       CASE WHEN age > 30 THEN '31+' WHEN age > 14 THEN '15-30' WHEN age > 7 THEN '8-14'
            ELSE '0-7' END AS age_band,
       count(*) AS open_issues,
       CAST(coalesce(sum(abs(CAST(quantity AS BIGINT))), 0) AS BIGINT) AS open_qty,
       min(report_date) AS oldest_date
FROM backlog
WHERE age IS NOT NULL
GROUP BY ALL
