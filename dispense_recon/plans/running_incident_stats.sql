-- The counters as they stand after each incident of a tenant's day.
SELECT tenant_id, report_date, employee_id, crib_bin, crib,
       row_number() OVER so_far AS incident_seq,
       CAST(sum(alarms) OVER so_far AS BIGINT) AS running_alarms,
       CAST(sum(cancels) OVER so_far AS BIGINT) AS running_cancels,
       CAST(sum(pending) OVER so_far AS BIGINT) AS running_pending,
       CAST(sum(matched) OVER so_far AS BIGINT) AS running_matched,
       CAST(sum(unmatched) OVER so_far AS BIGINT) AS running_unmatched
FROM ${incident_balance}
WINDOW so_far AS (PARTITION BY tenant_id, report_date ORDER BY crib, employee_id, crib_bin)
