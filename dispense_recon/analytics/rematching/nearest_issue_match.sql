-- Each alarm instant with the latest issue since the evening before.
WITH instants AS (
    SELECT employee_id, crib_bin, event_ts, report_date, count(*) AS alarms
    FROM ${alarm_extract}
    GROUP BY ALL
)
SELECT a.employee_id, a.crib_bin, a.event_ts, a.alarms, l.trans_number, l.trans_ts,
       (epoch_us(a.event_ts) - epoch_us(l.trans_ts)) / 1e6 AS gap_seconds,
       l.is_open_issue AS still_open
FROM instants AS a
LEFT JOIN ${dated_ledger} AS l
    ON l.employee_id = a.employee_id AND l.crib_bin = a.crib_bin AND l.trans_type = 'ISSUE'
   AND l.trans_ts BETWEEN a.report_date - INTERVAL 2 HOUR AND a.event_ts
QUALIFY row_number() OVER (
    PARTITION BY a.employee_id, a.crib_bin, a.event_ts ORDER BY l.trans_ts DESC, l.trans_number DESC
) = 1
