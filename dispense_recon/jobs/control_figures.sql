-- Exact figures for every column of the five database tables.
WITH declared AS (
    SELECT 'event_log' AS table_name, column_name, column_type
    FROM (DESCRIBE event_log)
    UNION ALL
    SELECT 'crib_transactions' AS table_name, column_name, column_type
    FROM (DESCRIBE crib_transactions)
    UNION ALL
    SELECT 'employees' AS table_name, column_name, column_type
    FROM (DESCRIBE employees)
    UNION ALL
    SELECT 'inventory' AS table_name, column_name, column_type
    FROM (DESCRIBE inventory)
    UNION ALL
    SELECT 'stations' AS table_name, column_name, column_type
    FROM (DESCRIBE stations)
), cells AS (
    SELECT 'event_log' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM event_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crib_transactions' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM crib_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employees' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM employees)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stations' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT d.table_name, d.column_name, count(c.column_name) AS row_count,
       count(c.column_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CAST(sum(coalesce(length(cell), 0)) FILTER (column_type = 'VARCHAR') AS BIGINT)
           AS total_chars,
       min(CAST(IF(column_type = 'TIMESTAMP', cell, NULL) AS TIMESTAMP)) AS min_ts,
       max(CAST(IF(column_type = 'TIMESTAMP', cell, NULL) AS TIMESTAMP)) AS max_ts
FROM declared AS d
LEFT JOIN cells AS c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY ALL
