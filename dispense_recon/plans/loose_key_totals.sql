-- The daily totals over tables whose keys are folded first.
WITH letters AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big
), folded_transactions AS (
    SELECT t.* REPLACE (
        translate(rtrim(issued_to, ' '), small, big) AS issued_to,
        translate(rtrim(item, ' '), small, big) AS item,
        translate(rtrim(crib_bin, ' '), small, big) AS crib_bin,
        translate(rtrim(trans_type, ' '), small, big) AS trans_type
    )
    FROM crib_transactions AS t, letters
), folded_employees AS (
    SELECT e.* REPLACE (translate(rtrim(employee_id, ' '), small, big) AS employee_id)
    FROM employees AS e, letters
), folded_inventory AS (
    SELECT translate(rtrim(item, ' '), small, big) AS item FROM inventory, letters
), folded_stations AS (
    SELECT s.* REPLACE (translate(rtrim(crib_bin, ' '), small, big) AS crib_bin)
    FROM stations AS s, letters
), folded_log AS (
    -- Words hold no spaces, so folding an alarm's fields only changes the case after its prefix.
    SELECT l.* REPLACE (
        'dispenser' AS program_name,
        message[:16] || translate(message[17:], small, big) AS message
    )
    FROM event_log AS l, letters
    WHERE translate(rtrim(l.program_name, ' '), small, big) = 'DISPENSER'
)
SELECT *
FROM (
    WITH crib_transactions AS (FROM folded_transactions),
         employees AS (FROM folded_employees),
         inventory AS (FROM folded_inventory),
         stations AS (FROM folded_stations),
         event_log AS (FROM folded_log)
    SELECT * FROM ${outcome_totals}
)
