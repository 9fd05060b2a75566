-- Every unknown key of the orphans compared with every master key of its kind.
WITH orphans AS ${orphan_transactions}, borne AS (
    SELECT unnest(['employee', 'item', 'station']) AS key_kind,
           unnest([issued_to, item, crib_bin]) AS key, quantity
    FROM orphans
), known (key_kind, key) AS (
    SELECT 'employee', employee_id FROM employees
    UNION SELECT 'item', item FROM inventory
    UNION SELECT 'station', crib_bin FROM stations
), unknown_keys AS (
    SELECT key_kind, key AS unknown_key, count(*) AS transaction_count,
           CAST(coalesce(sum(abs(CAST(quantity AS BIGINT))), 0) AS BIGINT) AS units
    FROM borne ANTI JOIN known USING (key_kind, key)
    WHERE key IS NOT NULL
    GROUP BY ALL
), letters AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz ' AS small, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big,
           array_to_string([chr(CAST(code AS INT)) FOR code IN range(1, 128)], '') AS single_bytes
), folded AS (
    SELECT key_kind, unknown_key, key, single_bytes,
           translate(unknown_key, small, big) AS a, translate(key, small, big) AS b
    FROM unknown_keys JOIN known USING (key_kind), letters
), nearest AS (
    -- DuckDB's distance counts bytes, so each character of a pair is first given a byte of its own.
    SELECT key_kind, unknown_key, key,
           levenshtein(translate(a, used, single_bytes), translate(b, used, single_bytes)) AS distance
    FROM (SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS used FROM folded)
    WHERE distance <= 1
    QUALIFY rank() OVER (PARTITION BY key_kind, unknown_key ORDER BY distance) = 1
)
SELECT key_kind, unknown_key, transaction_count, units, CAST(min(distance) AS INT) AS key_distance,
       count(key) AS candidates, CASE WHEN count(key) = 1 THEN min(key) END AS proposed_key
FROM unknown_keys LEFT JOIN nearest USING (key_kind, unknown_key)
GROUP BY ALL
