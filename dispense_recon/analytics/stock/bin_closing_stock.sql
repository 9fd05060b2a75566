-- For each day of the scheduled period, a bin's last reading up to then.
SELECT r.crib_bin, d.report_date AS stock_date,
       arg_max(r.bin_qty, r.place) AS closing_qty, arg_max_null(r.item, r.place) AS item,
       max(r.trans_ts) AS reading_ts,
       count(*) FILTER (CAST(r.trans_ts AS DATE) = d.report_date) AS movements
FROM ${stock_readings} AS r
JOIN ${scheduled_period} AS d ON CAST(r.trans_ts AS DATE) <= d.report_date
GROUP BY ALL
