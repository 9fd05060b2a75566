-- All alarms, readable or not, with their fields and their first defect.
WITH worded AS (
    SELECT *, string_split(message, ' ') AS words
    FROM event_log
    WHERE log_key IS NULL AND program_name = 'dispenser'
), fields AS (
    SELECT *, words[9] AS employee_id, words[-1] AS crib_bin,
           CASE WHEN regexp_full_match(split_part(words[-1], '-', 1), '[0-9]{1,18}')
                THEN CAST(split_part(words[-1], '-', 1) AS BIGINT) END AS crib
    FROM worded
    WHERE words[1:3] = ['No', 'Drop', 'detected']
)
SELECT event_ts, message, program_name, received_ts, employee_id, crib_bin, crib,
       CASE WHEN len(words) < 9 THEN 'too_short'
            WHEN crib IS NULL THEN 'bad_crib'
            WHEN event_ts IS NULL THEN 'no_time' END AS reason
FROM fields
