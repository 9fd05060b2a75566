-- Current transactions with a time and a known employee, item and bin.
SELECT t.trans_number, t.crib, t.crib_bin, t.item, e.employee_id, t.trans_ts, t.quantity,
       t.trans_type, t.status, t.bin_qty, s.crib AS station_crib, s.bin,
       coalesce(nullif(e.cost_center, 'None'), 'NA') AS cost_center,
       coalesce(nullif(e.job_role, 'None'), 'NA') AS job_role,
       coalesce(abs(CAST(t.quantity AS BIGINT)), 0) AS units
FROM ${current_transactions} AS t
JOIN ${chosen_employees} AS e ON e.employee_id = t.issued_to
JOIN ${chosen_stations} AS s ON s.crib_bin = t.crib_bin
WHERE t.trans_ts IS NOT NULL AND t.item IN (SELECT item FROM inventory)
