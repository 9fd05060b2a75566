-- Checked and failing rows per table and rule.
WITH latest AS ${current_transactions}
SELECT 'event_log' AS table_name, 'null_time' AS rule_name,
       count(*) AS checked_rows, count(*) - count(event_ts) AS failures
FROM event_log
UNION ALL
SELECT 'event_log', 'null_message', count(*), count(*) - count(message) FROM event_log
UNION ALL
SELECT 'event_log', 'repeated_row', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_log))
FROM event_log
UNION ALL
SELECT 'crib_transactions', 'null_time', count(*), count(*) - count(trans_ts) FROM latest
UNION ALL
SELECT 'crib_transactions', 'null_crib', count(*), count(*) - count(crib) FROM latest
UNION ALL
SELECT 'crib_transactions', 'null_quantity', count(*), count(*) - count(quantity) FROM latest
UNION ALL
SELECT 'crib_transactions', 'wrong_sign', count(*),
       count(*) FILTER (trans_type = 'ISSUE' AND quantity < 0
                        OR trans_type = 'CANCL' AND quantity > 0)
FROM latest
UNION ALL
SELECT 'employees', 'repeated_key', count(*), count(*) - count(DISTINCT employee_id) FROM employees
UNION ALL
SELECT 'inventory', 'repeated_key', count(*), count(*) - count(DISTINCT item) FROM inventory
UNION ALL
SELECT 'stations', 'repeated_key', count(*), count(*) - count(DISTINCT crib_bin) FROM stations
UNION ALL
SELECT 'employees', 'conflicting_key', (SELECT count(*) FROM employees), count(*)
FROM (SELECT 1 FROM (SELECT DISTINCT * FROM employees) GROUP BY employee_id HAVING count(*) > 1)
UNION ALL
SELECT 'stations', 'conflicting_key', (SELECT count(*) FROM stations), count(*)
FROM (SELECT 1 FROM (SELECT DISTINCT * FROM stations) GROUP BY crib_bin HAVING count(*) > 1)
