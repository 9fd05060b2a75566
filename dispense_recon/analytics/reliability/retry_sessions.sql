-- Runs of issues of one pair that are at most five minutes apart.
WITH gaps AS (
    SELECT *,
           trans_ts > lag(trans_ts) OVER (PARTITION BY employee_id, crib_bin ORDER BY trans_ts)
               + INTERVAL 5 MINUTE AS opens
    FROM ${dated_ledger}
    WHERE trans_type = 'ISSUE'
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY employee_id, crib_bin ORDER BY trans_ts)
               AS session
    FROM gaps
), sessions AS (
    SELECT employee_id, crib_bin, min(trans_ts) AS start_ts, max(trans_ts) AS end_ts,
           count(*) AS issues, CAST(sum(IF(is_open_issue, units, 0)) AS BIGINT) AS open_qty
    FROM numbered
    GROUP BY employee_id, crib_bin, session
    HAVING issues >= 2
)
SELECT s.*, count(a.event_ts) AS alarms
FROM sessions AS s
LEFT JOIN ${alarm_extract} AS a
    ON a.employee_id = s.employee_id AND a.crib_bin = s.crib_bin
   AND a.event_ts BETWEEN s.start_ts AND s.end_ts + INTERVAL 60 SECOND
GROUP BY ALL
