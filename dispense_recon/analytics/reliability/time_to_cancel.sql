-- Per tenant, quantiles of the seconds from first alarm to first cancellation.
WITH delays AS (
    SELECT i.tenant_id, (epoch_us(min(l.trans_ts)) - epoch_us(i.first_ts)) / 1e6 AS delay
    FROM ${tenant_incidents} AS i
    LEFT JOIN ${dated_ledger} AS l
        ON l.employee_id = i.employee_id AND l.crib_bin = i.crib_bin
       AND l.is_cancellation AND l.trans_date BETWEEN i.report_date AND i.report_date + 1
    GROUP BY i.tenant_id, i.report_date, i.employee_id, i.crib_bin, i.first_ts
), sorted AS (
    SELECT tenant_id, count(*) AS incidents, count(delay) AS n,
           list(greatest(delay, 0) ORDER BY delay) FILTER (delay IS NOT NULL) AS ascending
    FROM delays
    GROUP BY tenant_id
)
SELECT tenant_id, incidents, n AS cancelled_incidents, ascending[(n + 1) // 2] AS median_seconds,
       ascending[(9 * n + 9) // 10] AS p90_seconds, ascending[n] AS max_seconds
FROM sorted
