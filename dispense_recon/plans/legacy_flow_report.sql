-- The report with double listing, a day that ends at 23:59:59, and cleaning by outcome.
WITH ledger AS (
    SELECT *, CAST(trans_ts AS TIME) <= TIME '23:59:59' AS within_day FROM ${dated_ledger}
), incidents AS (
    SELECT t.tenant_id, a.report_date, a.employee_id, a.crib_bin, count(*) AS alarms
    FROM ${alarm_extract} AS a
    JOIN ${active_tenants} AS t ON a.crib BETWEEN t.first_crib AND t.last_crib
    WHERE CAST(a.event_ts AS TIME) <= TIME '23:59:59'
    GROUP BY ALL
), weighed AS (
    SELECT i.*, l.trans_number, l.trans_ts, l.trans_date, l.is_cancellation,
           i.alarms - count(*) FILTER (l.is_cancellation) OVER incident AS pending,
           max(l.trans_date) FILTER (l.is_open_issue) OVER incident AS candidate_date
    FROM incidents AS i
    JOIN ledger AS l USING (employee_id, crib_bin)
    WHERE l.is_cancellation AND l.trans_date - i.report_date IN (0, 1)
       OR l.is_open_issue AND l.trans_date = i.report_date AND l.within_day
       OR l.is_open_issue AND l.trans_date = i.report_date - 1 AND hour(l.trans_ts) >= 22
    WINDOW incident AS (PARTITION BY i.tenant_id, i.report_date, i.employee_id, i.crib_bin)
), explained AS (
    SELECT tenant_id, report_date, trans_number FROM weighed WHERE is_cancellation
), labelled AS (
    SELECT *, 'CANCELADO POR NAO QUEDA' AS outcome FROM explained
    UNION ALL
    SELECT tenant_id, report_date, trans_number, 'NAO QUEDA'
    FROM weighed
    WHERE NOT is_cancellation AND trans_date = candidate_date
    QUALIFY pending >= row_number() OVER (
        PARTITION BY tenant_id, report_date, employee_id, crib_bin ORDER BY trans_ts, trans_number
    )
    UNION ALL
    SELECT tenant_id, report_date, trans_number,
           CASE WHEN is_open_issue THEN 'ENTREGUE' ELSE 'CANCELADO' END
    FROM ${booked_transactions} AS b
    ANTI JOIN explained USING (tenant_id, report_date, trans_number)
    WHERE CAST(trans_ts AS TIME) <= TIME '23:59:59'
)
SELECT r.tenant_id, r.report_date,
       s.* REPLACE (
           CASE WHEN r.outcome = 'ENTREGUE' THEN IF(e.cost_center = 'None', 'NA', e.cost_center)
                ELSE coalesce(nullif(replace(e.cost_center, ' ', ''), 'None'), 'NA')
           END AS cost_center,
           CASE WHEN r.outcome = 'ENTREGUE' THEN IF(e.job_role = 'None', 'NA', e.job_role)
                ELSE coalesce(nullif(replace(e.job_role, ' ', ''), 'None'), 'NA')
           END AS job_role
       ),
       r.outcome
FROM labelled AS r
JOIN ledger AS l ON l.trans_number = r.trans_number
JOIN ${chosen_employees} AS e ON e.employee_id = l.employee_id
JOIN ${shown_ledger} AS s ON s.trans_number = r.trans_number
