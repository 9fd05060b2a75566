-- The transactions weighed for each incident, with their verdicts.
WITH weighed AS (
    SELECT b.tenant_id, b.report_date, b.employee_id, b.crib_bin, b.pending,
           l.trans_number, l.trans_ts, l.quantity, l.is_cancellation,
           l.is_open_issue
               AND l.trans_date = max(l.trans_date) FILTER (l.is_open_issue) OVER incident
               AS is_candidate
    FROM ${incident_balance} AS b
    JOIN ${dated_ledger} AS l USING (employee_id, crib_bin)
    WHERE l.is_cancellation AND l.trans_date - b.report_date IN (0, 1)
       OR l.is_open_issue
          AND l.trans_ts >= b.report_date - INTERVAL 2 HOUR AND l.trans_date <= b.report_date
    WINDOW incident AS (PARTITION BY b.tenant_id, b.report_date, b.employee_id, b.crib_bin)
), ranked AS (
    SELECT *,
           CASE WHEN is_candidate THEN row_number() OVER (
               PARTITION BY tenant_id, report_date, employee_id, crib_bin, is_candidate
               ORDER BY trans_ts, trans_number
           ) END AS candidate_rank
    FROM weighed
)
SELECT tenant_id, report_date, employee_id, crib_bin, trans_number, trans_ts, quantity,
       CASE WHEN is_cancellation THEN 'cancellation'
            WHEN NOT is_candidate THEN 'evening_ignored'
            WHEN candidate_rank <= pending THEN 'chosen'
            ELSE 'spare' END AS verdict,
       candidate_rank
FROM ranked
