-- Alarms with the issues of their pair in the two minutes before.
SELECT DISTINCT t.trans_number, a.employee_id, a.crib_bin, t.trans_ts, a.event_ts
FROM ${alarm_extract} AS a
JOIN crib_transactions AS t
    ON t.issued_to = a.employee_id AND t.crib_bin = a.crib_bin
   AND a.event_ts BETWEEN t.trans_ts AND t.trans_ts + INTERVAL 2 MINUTE
WHERE t.trans_type = 'ISSUE'
