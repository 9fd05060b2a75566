-- What each run labelled for each tenant, from the rows received by its time.
WITH active AS ${active_tenants},
ledger AS ${ledger_seen_by_runs},
incidents AS ${incidents_seen_by_runs},
weighed AS (
    SELECT i.tenant_id, l.*,
           i.alarms - count(*) FILTER (l.is_cancellation) OVER incident AS pending,
           max(l.trans_date) FILTER (NOT l.is_cancellation) OVER incident AS candidate_date
    FROM ledger AS l
    JOIN incidents AS i USING (run_id, employee_id, crib_bin)
    WINDOW incident AS (PARTITION BY i.run_id, i.tenant_id, i.employee_id, i.crib_bin)
), claimed AS (
    SELECT run_id, tenant_id, report_date, trans_number, quantity,
           IF(is_cancellation, 'CANCELADO POR NAO QUEDA', 'NAO QUEDA') AS outcome
    FROM weighed
    WHERE is_cancellation OR trans_date = candidate_date
    QUALIFY is_cancellation OR pending >= row_number() OVER (
        PARTITION BY run_id, tenant_id, employee_id, crib_bin, is_cancellation
        ORDER BY trans_ts, trans_number
    )
)
SELECT * FROM claimed
UNION ALL
SELECT run_id, tenant_id, report_date, trans_number, quantity,
       IF(is_cancellation, 'CANCELADO', 'ENTREGUE')
FROM ledger AS l
JOIN active AS t ON l.crib BETWEEN t.first_crib AND t.last_crib
ANTI JOIN claimed USING (run_id, tenant_id, trans_number)
WHERE trans_date = report_date
