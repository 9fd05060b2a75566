-- Rows by kind and by calendar days between happening and arriving.
WITH arrivals AS (
    SELECT 'alarm' AS row_kind, event_ts AS ts, received_ts FROM ${alarm_extract}
    UNION ALL
    SELECT IF(received_ts = min(received_ts) OVER (PARTITION BY trans_number),
              'new_transaction', 'changed_transaction'),
           trans_ts, received_ts
    FROM (SELECT DISTINCT * FROM crib_transactions)
), counted AS (
    SELECT row_kind, CAST(CAST(received_ts AS DATE) - CAST(ts AS DATE) AS INTEGER) AS lag_days,
           count(*) AS row_count
    FROM arrivals
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(row_count) OVER (PARTITION BY row_kind ORDER BY lag_days)
           / sum(row_count) OVER (PARTITION BY row_kind) AS arrived_share
FROM counted
