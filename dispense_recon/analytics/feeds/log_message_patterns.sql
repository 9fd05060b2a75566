-- Log rows and accepted alarms per program and message pattern.
WITH counted AS (
    SELECT program_name, message, event_ts, false AS as_alarm FROM event_log
    UNION ALL
    SELECT program_name, message, event_ts, true FROM ${parsed_alarms} WHERE reason IS NULL
)
SELECT coalesce(program_name, '') AS program_name,
       array_to_string(
           list_transform(
               string_split(regexp_split_to_array(coalesce(message, ''), '[\r\n]')[1], ' '),
               lambda word: IF(regexp_matches(word, '[0-9]'), '#', word)
           ),
           ' '
       ) AS message_pattern,
       count(*) FILTER (NOT as_alarm) AS row_count, count(*) FILTER (as_alarm) AS alarms,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM counted
GROUP BY 1, 2
