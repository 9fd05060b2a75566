-- Log rows on scheduled days.
SELECT CAST(event_ts AS DATE) AS report_date, event_ts, message
FROM event_log
WHERE CAST(event_ts AS DATE) IN (SELECT report_date FROM ${scheduled_runs})
