-- The readable alarms.
SELECT event_ts, CAST(event_ts AS DATE) AS report_date, employee_id, crib_bin, crib, received_ts
FROM ${parsed_alarms}
WHERE reason IS NULL
