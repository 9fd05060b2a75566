-- Runs of three or more consecutive days with alarms at a bin.
WITH marked AS (
    SELECT *,
           report_date
               - CAST(dense_rank() OVER (PARTITION BY crib_bin ORDER BY report_date) AS INTEGER)
               AS streak
    FROM ${alarm_extract}
)
SELECT crib_bin, min(report_date) AS first_date, max(report_date) AS last_date,
       CAST(count(DISTINCT report_date) AS INTEGER) AS streak_days, count(*) AS alarms,
       count(DISTINCT employee_id) AS employees_hit
FROM marked
GROUP BY crib_bin, streak
HAVING streak_days >= 3
