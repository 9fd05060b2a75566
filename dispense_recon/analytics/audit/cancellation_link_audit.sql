-- Each cancellation against the transaction that it names.
WITH links AS (
    SELECT l.*, own.related_key, t.trans_number AS target, t.status AS target_status,
           (t.trans_type = 'ISSUE' AND t.issued_to = l.employee_id AND t.crib_bin = l.crib_bin)
               IS TRUE AS fits
    FROM ${dated_ledger} AS l
    JOIN ${current_transactions} AS own ON own.trans_number = l.trans_number
    LEFT JOIN ${current_transactions} AS t ON t.trans_number = own.related_key
    WHERE l.is_cancellation
)
SELECT trans_number, related_key,
       CASE WHEN related_key IS NULL THEN 'missing'
            WHEN target IS NULL THEN 'dangling'
            WHEN NOT fits THEN 'mismatch'
            WHEN row_number() OVER (PARTITION BY target, fits ORDER BY trans_ts, trans_number) > 1
                THEN 'repeat'
            WHEN target_status IS NULL THEN 'still_open'
            ELSE 'ok' END AS link_state,
       EXISTS (
           FROM ${alarm_extract} AS a
           WHERE a.employee_id = links.employee_id AND a.crib_bin = links.crib_bin
             AND links.trans_date - a.report_date IN (0, 1)
       ) AS explained
FROM links
