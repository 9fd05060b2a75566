-- Each tenant's counters under nine settings of look-back and horizon.
WITH settings AS (
    SELECT * FROM (VALUES (0), (2), (6)) AS l(lookback_hours),
                  (VALUES (24), (48), (96)) AS h(horizon_hours)
), counted AS (
    SELECT i.tenant_id, i.report_date, i.employee_id, i.crib_bin, i.alarms, s.*,
           count(*) FILTER (
               l.is_cancellation AND l.trans_date >= i.report_date
               AND l.trans_ts < i.report_date + to_hours(s.horizon_hours)
           ) AS cancels,
           count(*) FILTER (l.is_open_issue AND l.trans_date = i.report_date) AS same_day,
           count(*) FILTER (
               l.is_open_issue AND l.trans_date < i.report_date
               AND l.trans_ts >= i.report_date - to_hours(s.lookback_hours)
           ) AS evening
    FROM ${tenant_incidents} AS i
    LEFT JOIN ${dated_ledger} AS l USING (employee_id, crib_bin), settings AS s
    GROUP BY ALL
), settled AS (
    SELECT *, greatest(alarms - cancels, 0) AS pending,
           least(pending, IF(same_day > 0, same_day, evening)) AS matched
    FROM counted
)
SELECT tenant_id, lookback_hours, horizon_hours,
       CAST(coalesce(sum(alarms), 0) AS BIGINT) AS alarms,
       CAST(coalesce(sum(cancels), 0) AS BIGINT) AS cancels,
       CAST(coalesce(sum(pending), 0) AS BIGINT) AS pending,
       CAST(coalesce(sum(matched), 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(pending - matched), 0) AS BIGINT) AS unmatched
FROM (SELECT tenant_id, settings.* FROM ${active_tenants} AS t, settings)
LEFT JOIN settled USING (tenant_id, lookback_hours, horizon_hours)
GROUP BY ALL
