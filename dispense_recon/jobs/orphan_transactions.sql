-- Current issues and cancellations without a time or with an unknown key.
WITH letters AS (
    -- The space has no counterpart, so translating removes it.
    SELECT 'abcdefghijklmnopqrstuvwxyz ' AS small, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big
)
SELECT trans_number, trans_type, issued_to, item, crib_bin, quantity,
       trans_ts IS NULL AS no_time,
       (issued_to IN (SELECT employee_id FROM employees)) IS NOT TRUE AS unknown_employee,
       (item IN (SELECT item FROM inventory)) IS NOT TRUE AS unknown_item,
       (crib_bin IN (SELECT crib_bin FROM stations)) IS NOT TRUE AS unknown_station,
       (trans_ts IS NOT NULL
        AND translate(issued_to, small, big)
            IN (SELECT translate(employee_id, small, big) FROM employees, letters)
        AND translate(item, small, big)
            IN (SELECT translate(item, small, big) FROM inventory, letters)
        AND translate(crib_bin, small, big)
            IN (SELECT translate(crib_bin, small, big) FROM stations, letters)
       ) IS TRUE AS repairable
FROM ${current_transactions} AS t, letters
WHERE trans_type IN ('ISSUE', 'CANCL')
  AND (no_time OR unknown_employee OR unknown_item OR unknown_station)
