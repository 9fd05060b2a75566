-- Transactions that tell a known bin's stock, numbered in order within their bin.
SELECT *, row_number() OVER (PARTITION BY crib_bin ORDER BY trans_ts, trans_number) AS place
FROM ${current_transactions}
WHERE trans_ts IS NOT NULL AND bin_qty IS NOT NULL AND crib_bin IN (SELECT crib_bin FROM stations)
