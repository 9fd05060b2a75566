-- Control figures of the log per day; `message_chars` is that of the readable alarms.
WITH dated AS (
    SELECT *, CAST(event_ts AS DATE) AS log_date FROM event_log
), alarms AS (
    SELECT CAST(event_ts AS DATE) AS day, count(*) AS alarms, sum(length(message)) AS chars
    FROM ${parsed_alarms} WHERE reason IS NULL GROUP BY day
)
SELECT log_date, count(*) AS row_count,
       count(DISTINCT (event_ts, message, log_key, program_name, received_ts)) AS distinct_rows,
       coalesce(max(alarms), 0) AS alarms, CAST(coalesce(max(chars), 0) AS BIGINT) AS message_chars,
       min(received_ts) AS first_received_ts, max(received_ts) AS last_received_ts
FROM dated LEFT JOIN alarms ON day = log_date
GROUP BY log_date
