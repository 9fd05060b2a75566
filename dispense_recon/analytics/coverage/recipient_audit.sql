-- Faulty entries of the active tenants' recipient lists.
WITH entries AS (
    SELECT tenant_id, CAST(generate_subscripts(recipients, 1) AS INTEGER) AS position,
           unnest(recipients) AS recipient
    FROM ${split_recipients}
    UNION ALL
    SELECT tenant_id, NULL, NULL FROM ${active_tenants} WHERE emails IS NULL
)
SELECT *,
       CASE WHEN recipient IS NULL THEN 'no_recipients'
            WHEN trim(recipient, ' ') = '' THEN 'empty'
            WHEN recipient LIKE '%;%' THEN 'wrong_separator'
            WHEN trim(recipient, ' ') NOT LIKE '_%@_%._%' OR recipient LIKE '%@%@%'
                 OR regexp_matches(trim(recipient, ' '), '[ \t\r\n]') THEN 'malformed'
            WHEN position > min(position) OVER (PARTITION BY tenant_id, lower(trim(recipient, ' ')))
                THEN 'repeated'
            WHEN recipient <> trim(recipient, ' ') THEN 'padded' END AS defect
FROM entries
QUALIFY defect IS NOT NULL
