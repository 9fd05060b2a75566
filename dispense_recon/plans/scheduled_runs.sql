-- Each firing of the timer with the day that it reports.
SELECT run_id, run_ts, CAST(run_ts AS DATE) - 2 AS report_date FROM report_runs
