-- Alarms with their ninth and last words.
SELECT event_ts, message, employee_id, crib_bin FROM ${parsed_alarms}
