-- Each incident with all its pair's cancellations from its day on.
SELECT b.tenant_id, b.report_date, b.employee_id, b.crib_bin, b.alarms, b.cancels,
       count(l.trans_number) AS open_cancels,
       CAST(coalesce(sum(l.units), 0) AS BIGINT) AS open_cancel_qty,
       greatest(b.alarms - open_cancels, 0) AS open_pending,
       max(l.trans_ts) AS last_cancel_ts
FROM ${incident_balance} AS b
LEFT JOIN ${dated_ledger} AS l
    ON l.employee_id = b.employee_id AND l.crib_bin = b.crib_bin
   AND l.is_cancellation AND l.trans_date >= b.report_date
GROUP BY b.tenant_id, b.report_date, b.employee_id, b.crib_bin, b.alarms, b.cancels
