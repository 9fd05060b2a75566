-- The ledger's transactions as a report shows them.
SELECT trans_number, station_crib AS crib, replace(bin, ' ', '') AS bin,
       replace(item, ' ', '') AS item, replace(employee_id, ' ', '') AS employee_id,
       trans_ts, quantity, trans_type, cost_center, job_role, bin_qty
FROM ${ledger_build}
