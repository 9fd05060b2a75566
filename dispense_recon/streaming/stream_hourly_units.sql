-- Current open issues and cancellations per crib and hour.
WITH kept AS (
    SELECT *, coalesce(abs(CAST(quantity AS BIGINT)), 0) AS units
    FROM ${current_transactions}
    WHERE crib IS NOT NULL AND trans_ts IS NOT NULL
      AND (trans_type = 'CANCL' OR trans_type = 'ISSUE' AND status IS NULL)
)
SELECT crib, date_trunc('hour', trans_ts) AS hour_start,
       count(*) FILTER (trans_type = 'ISSUE') AS open_issues,
       CAST(sum(IF(trans_type = 'ISSUE', units, 0)) AS BIGINT) AS open_issue_qty,
       count(*) FILTER (trans_type = 'CANCL') AS cancellations,
       CAST(sum(IF(trans_type = 'CANCL', units, 0)) AS BIGINT) AS cancelled_qty
FROM kept
GROUP BY ALL
