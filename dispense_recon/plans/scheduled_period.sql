-- Every day from the first to the last that a run reports.
SELECT CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE)
           AS report_date
FROM ${scheduled_runs}
