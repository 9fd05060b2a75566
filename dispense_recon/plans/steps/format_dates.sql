-- Ledger times as dates and as text.
SELECT trans_number, trans_date, strftime(trans_ts, '%Y-%m-%d') AS date_text,
       CAST(trans_ts AS VARCHAR) AS time_text
FROM ${dated_ledger}
