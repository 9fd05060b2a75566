-- Alarms per incident.
SELECT * EXCLUDE (first_ts, last_ts) FROM ${tenant_incidents}
