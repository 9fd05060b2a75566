-- Ledger codes without spaces.
SELECT trans_number, replace(bin, ' ', '') AS bin, replace(item, ' ', '') AS item,
       replace(employee_id, ' ', '') AS employee_id, replace(trans_type, ' ', '') AS trans_type
FROM ${ledger_build}
