-- Open issues and cancellations per tenant and day.
SELECT tenant_id, report_date,
       count(*) FILTER (is_open_issue) AS open_issues,
       CAST(sum(IF(is_open_issue, units, 0)) AS BIGINT) AS open_issue_qty,
       count(*) FILTER (is_cancellation) AS cancellations,
       CAST(sum(IF(is_cancellation, units, 0)) AS BIGINT) AS cancelled_qty
FROM ${booked_transactions}
GROUP BY ALL
