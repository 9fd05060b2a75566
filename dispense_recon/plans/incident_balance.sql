-- Each incident's alarms against the cancellations and open issues of its employee and bin.
WITH counted AS (
    SELECT i.tenant_id, i.report_date, i.employee_id, i.crib_bin, i.crib, i.alarms,
           count(*) FILTER (l.is_cancellation AND l.trans_date - i.report_date IN (0, 1))
               AS cancels,
           count(*) FILTER (l.is_open_issue AND l.trans_date = i.report_date) AS same_day,
           count(*) FILTER (
               l.is_open_issue AND l.trans_date = i.report_date - 1 AND hour(l.trans_ts) >= 22
           ) AS evening
    FROM ${tenant_incidents} AS i
    LEFT JOIN ${dated_ledger} AS l USING (employee_id, crib_bin)
    GROUP BY ALL
)
SELECT tenant_id, report_date, employee_id, crib_bin, crib, alarms, cancels,
       greatest(alarms - cancels, 0) AS pending,
       greatest(cancels - alarms, 0) AS excess_cancels,
       CASE WHEN same_day > 0 THEN same_day ELSE evening END AS candidates,
       least(pending, candidates) AS matched,
       pending - matched AS unmatched
FROM counted
