-- The counters of every run and active tenant.
WITH counted AS (
    SELECT i.run_id, i.tenant_id, i.employee_id, i.crib_bin, i.alarms,
           count(*) FILTER (l.is_cancellation) AS cancels,
           count(*) FILTER (NOT l.is_cancellation AND l.trans_date = l.report_date) AS same_day,
           count(*) FILTER (NOT l.is_cancellation AND l.trans_date < l.report_date) AS evening
    FROM ${incidents_seen_by_runs} AS i
    LEFT JOIN ${ledger_seen_by_runs} AS l USING (run_id, employee_id, crib_bin)
    GROUP BY ALL
), balanced AS (
    SELECT *, greatest(alarms - cancels, 0) AS pending,
           least(pending, IF(same_day > 0, same_day, evening)) AS matched
    FROM counted
), expected AS (
    SELECT run_id, tenant_id, report_date FROM ${scheduled_runs} AS r, ${active_tenants} AS t
)
SELECT run_id, tenant_id, report_date, count(b.alarms) AS incidents,
       CAST(coalesce(sum(b.alarms), 0) AS BIGINT) AS alarms,
       CAST(coalesce(sum(b.cancels), 0) AS BIGINT) AS cancels,
       CAST(coalesce(sum(b.pending), 0) AS BIGINT) AS pending,
       CAST(coalesce(sum(b.matched), 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(b.pending - b.matched), 0) AS BIGINT) AS unmatched
FROM expected
LEFT JOIN balanced AS b USING (run_id, tenant_id)
GROUP BY ALL
