-- The ledger rows that each run could use, from the versions received by its time.
WITH seen AS (
    SELECT r.run_id, r.report_date, t.*
    FROM ${scheduled_runs} AS r
    JOIN crib_transactions AS t ON t.received_ts <= r.run_ts
    QUALIFY row_number() OVER (PARTITION BY r.run_id, trans_number ORDER BY received_ts DESC) = 1
)
SELECT *, issued_to AS employee_id, CAST(trans_ts AS DATE) AS trans_date,
       trans_type = 'CANCL' AS is_cancellation
FROM seen
WHERE issued_to IN (SELECT employee_id FROM employees)
  AND item IN (SELECT item FROM inventory)
  AND crib_bin IN (SELECT crib_bin FROM stations)
  AND (trans_type = 'CANCL' AND trans_ts >= report_date
       OR trans_type = 'ISSUE' AND status IS NULL
          AND trans_ts >= report_date - INTERVAL 2 HOUR AND trans_ts < report_date + 1)
