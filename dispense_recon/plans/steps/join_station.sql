-- Transactions with their station.
SELECT t.trans_number, t.crib_bin, t.crib, s.crib AS station_crib, s.bin
FROM ${current_transactions} AS t
JOIN ${chosen_stations} AS s ON s.crib_bin = t.crib_bin
