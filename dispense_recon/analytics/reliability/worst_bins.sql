-- Each tenant's ten bins with the most alarms per issue.
WITH alarmed AS (
    SELECT tenant_id, crib_bin, CAST(sum(alarms) AS BIGINT) AS alarms
    FROM ${tenant_incidents}
    GROUP BY ALL
), used AS (
    SELECT crib_bin, count(*) AS issues FROM ${ledger_build} WHERE trans_type = 'ISSUE' GROUP BY ALL
)
SELECT tenant_id,
       CAST(row_number() OVER (
           PARTITION BY tenant_id ORDER BY alarms / issues DESC, alarms DESC, crib_bin
       ) AS INTEGER) AS bin_rank,
       crib_bin, alarms, issues, alarms / issues AS alarm_rate
FROM alarmed
JOIN used USING (crib_bin)
WHERE issues >= 10
QUALIFY bin_rank <= 10
