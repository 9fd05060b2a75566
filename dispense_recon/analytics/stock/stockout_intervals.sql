-- Runs of consecutive readings without stock.
WITH readings AS ${stock_readings},
empties AS (
    SELECT *, place - row_number() OVER (PARTITION BY crib_bin ORDER BY place) AS run
    FROM readings
    WHERE bin_qty <= 0
), runs AS (
    SELECT crib_bin, arg_min(trans_number, place) AS first_number, min(trans_ts) AS start_ts,
           max(place) AS last_place, count(*) AS length
    FROM empties
    GROUP BY crib_bin, run
)
SELECT r.crib_bin, r.first_number, r.start_ts, n.trans_ts AS end_ts, r.length AS readings,
       count(a.event_ts) AS alarms
FROM runs AS r
LEFT JOIN readings AS n ON n.crib_bin = r.crib_bin AND n.place = r.last_place + 1
LEFT JOIN ${alarm_extract} AS a
    ON a.crib_bin = r.crib_bin AND a.event_ts >= r.start_ts
   AND a.event_ts < coalesce(n.trans_ts, 'infinity')
GROUP BY ALL
