-- The ledger with each row's date and kind.
SELECT *, CAST(trans_ts AS DATE) AS trans_date,
       coalesce(trans_type = 'ISSUE' AND status IS NULL, false) AS is_open_issue,
       coalesce(trans_type = 'CANCL', false) AS is_cancellation
FROM ${ledger_build}
