-- Runs of three or more alarms at a bin that are less than thirty minutes apart.
WITH gaps AS (
    SELECT *,
           event_ts >= lag(event_ts) OVER (PARTITION BY crib_bin ORDER BY event_ts)
               + INTERVAL 30 MINUTE AS opens
    FROM ${alarm_extract}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY crib_bin ORDER BY event_ts) AS burst
    FROM gaps
)
SELECT crib_bin, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS alarms,
       count(DISTINCT employee_id) AS employees_hit
FROM numbered
GROUP BY crib_bin, burst
HAVING alarms >= 3
