-- Readings that differ from what the reading before and the booking imply.
WITH readings AS ${stock_readings}
SELECT r.trans_number, r.crib_bin, r.trans_ts, p.trans_number AS previous_number,
       CAST(p.bin_qty AS BIGINT) - coalesce(r.quantity, 0) AS expected_qty, r.bin_qty,
       r.bin_qty - expected_qty AS difference
FROM readings AS r
JOIN readings AS p ON p.crib_bin = r.crib_bin AND p.place = r.place - 1
WHERE difference <> 0
