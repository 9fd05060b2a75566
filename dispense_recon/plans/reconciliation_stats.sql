-- The counters of each tenant's day.
SELECT tenant_id, report_date, count(alarms) AS incidents,
       CAST(coalesce(sum(alarms), 0) AS BIGINT) AS alarms,
       CAST(coalesce(sum(cancels), 0) AS BIGINT) AS cancels,
       CAST(coalesce(sum(pending), 0) AS BIGINT) AS pending,
       CAST(coalesce(sum(matched), 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(unmatched), 0) AS BIGINT) AS unmatched
FROM ${incident_balance} AS b
FULL JOIN ${scheduled_tenant_days} AS d USING (tenant_id, report_date)
GROUP BY ALL
