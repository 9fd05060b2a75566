-- Open issues and cancellations, once for each active tenant that covers their own crib.
SELECT t.tenant_id, l.trans_date AS report_date, l.*
FROM ${dated_ledger} AS l
JOIN ${active_tenants} AS t ON l.crib BETWEEN t.first_crib AND t.last_crib
WHERE l.is_open_issue OR l.is_cancellation
