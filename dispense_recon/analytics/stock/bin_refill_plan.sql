-- The last scheduled day's stock against the demand of the 28 days up to it.
WITH closing AS (
    SELECT *, greatest(closing_qty, 0) AS stock
    FROM ${bin_closing_stock}
    WHERE stock_date = (SELECT max(report_date) FROM ${scheduled_runs})
), measured AS (
    SELECT c.*,
           (SELECT greatest(max(r.bin_qty), 0) FROM ${stock_readings} AS r
            WHERE r.crib_bin = c.crib_bin AND CAST(r.trans_ts AS DATE) <= c.stock_date) AS full_qty,
           (SELECT CAST(sum(l.units) AS BIGINT) FROM ${dated_ledger} AS l
            WHERE l.crib_bin = c.crib_bin AND l.is_open_issue
              AND l.trans_date BETWEEN c.stock_date - 27 AND c.stock_date) AS demand_qty
    FROM closing AS c
)
SELECT crib_bin, item, closing_qty, full_qty, demand_qty,
       28 * CAST(stock AS DOUBLE) / demand_qty AS days_left, full_qty - stock AS refill_qty
FROM measured
WHERE demand_qty > 0 AND days_left < 7
