-- Activity at cribs outside every active tenant's range.
WITH roster AS ${roster_load},
activity AS (
    SELECT crib, trans_type AS kind, trans_ts AS ts
    FROM ${ledger_build}
    WHERE trans_type IN ('ISSUE', 'CANCL') AND crib IS NOT NULL
    UNION ALL
    SELECT crib, 'alarm', event_ts FROM ${alarm_extract}
)
SELECT crib,
       IF(EXISTS (FROM roster WHERE crib BETWEEN first_crib AND last_crib),
          'inactive_tenant', 'no_tenant') AS reason,
       count(*) FILTER (kind = 'ISSUE') AS issues,
       count(*) FILTER (kind = 'CANCL') AS cancellations,
       count(*) FILTER (kind = 'alarm') AS alarms,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM activity
WHERE NOT EXISTS (
    FROM roster WHERE roster_state = 'active' AND crib BETWEEN first_crib AND last_crib
)
GROUP BY crib
