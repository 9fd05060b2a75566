-- Employees more than five median absolute deviations above their peers' median.
WITH sums AS (
    SELECT tenant_id, job_role, employee_id, CAST(sum(units) AS BIGINT) AS delivered_qty
    FROM ${report_units}
    WHERE outcome = 'ENTREGUE'
    GROUP BY ALL
), centred AS (
    SELECT *, count(*) OVER peer_group AS peers, median(delivered_qty) OVER peer_group AS median_qty
    FROM sums
    WINDOW peer_group AS (PARTITION BY tenant_id, job_role)
)
SELECT *,
       greatest(median(abs(delivered_qty - median_qty)) OVER (PARTITION BY tenant_id, job_role), 1)
           AS spread,
       (delivered_qty - median_qty) / spread AS score
FROM centred
WHERE peers >= 5
QUALIFY score > 5
