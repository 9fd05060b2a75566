-- Issues and alarms per crib and day, and over that day and the six before.
WITH issued AS (
    SELECT crib, trans_date AS report_date, count(*) AS n
    FROM ${dated_ledger}
    WHERE trans_type = 'ISSUE' AND crib IS NOT NULL
    GROUP BY ALL
), alarmed AS (
    SELECT crib, report_date, count(*) AS n FROM ${alarm_extract} GROUP BY ALL
), daily AS (
    SELECT crib, report_date, coalesce(issued.n, 0) AS issues, coalesce(alarmed.n, 0) AS alarms
    FROM issued
    FULL JOIN alarmed USING (crib, report_date)
)
SELECT d.*, CAST(sum(w.issues) AS BIGINT) AS issues_7d, CAST(sum(w.alarms) AS BIGINT) AS alarms_7d,
       sum(w.alarms) / nullif(sum(w.issues), 0) AS alarm_rate_7d
FROM daily AS d
JOIN daily AS w ON w.crib = d.crib AND d.report_date - w.report_date BETWEEN 0 AND 6
GROUP BY ALL
