-- Issues and cancellations whose three crib numbers are not all equal.
WITH named AS (
    SELECT *,
           CASE WHEN regexp_full_match(split_part(crib_bin, '-', 1), '[0-9]{1,18}')
                THEN CAST(split_part(crib_bin, '-', 1) AS BIGINT) END AS named_crib
    FROM ${ledger_build}
    WHERE trans_type IN ('ISSUE', 'CANCL')
)
SELECT trans_number, crib_bin, crib, station_crib, named_crib, units,
       EXISTS (
           FROM ${active_tenants}
           WHERE ((crib BETWEEN first_crib AND last_crib) IS TRUE)
              <> ((named_crib BETWEEN first_crib AND last_crib) IS TRUE)
       ) AS changes_tenant
FROM named
WHERE NOT coalesce(crib = station_crib AND station_crib = named_crib, false)
