-- Incidents past their deadline that no cancellation, in any version, answers.
WITH incidents AS (
    SELECT report_date, employee_id, crib_bin, count(*) AS alarms,
           report_date + INTERVAL 48 HOUR AS deadline_ts
    FROM ${alarm_extract}
    GROUP BY report_date, employee_id, crib_bin
), arrivals AS (
    SELECT received_ts FROM event_log UNION ALL SELECT received_ts FROM crib_transactions
)
SELECT i.*
FROM incidents AS i
ANTI JOIN crib_transactions AS t
    ON t.trans_type = 'CANCL' AND t.issued_to = i.employee_id AND t.crib_bin = i.crib_bin
   AND t.trans_ts >= i.report_date AND t.trans_ts < i.deadline_ts
WHERE i.deadline_ts <= (SELECT max(received_ts) FROM arrivals)
