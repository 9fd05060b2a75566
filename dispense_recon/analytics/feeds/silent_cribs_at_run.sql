-- Every upload held against every run.
WITH uploads AS (
    SELECT * FROM crib_transactions
    QUALIFY row_number() OVER (PARTITION BY trans_number ORDER BY received_ts) = 1
), heard AS (
    SELECT run_id, crib, report_date,
           max(received_ts) FILTER (received_ts <= run_ts) AS last_heard_ts,
           min(received_ts) FILTER (received_ts > run_ts) AS next_heard_ts,
           count(*) FILTER (received_ts > run_ts AND CAST(trans_ts AS DATE) = report_date)
               AS missed_transactions
    FROM uploads, ${scheduled_runs} AS r
    GROUP BY ALL
)
SELECT run_id, tenant_id, h.* EXCLUDE (run_id)
FROM heard AS h
JOIN ${active_tenants} AS t ON crib BETWEEN first_crib AND last_crib
WHERE last_heard_ts < report_date + 1
