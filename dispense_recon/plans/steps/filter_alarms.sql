-- Alarms, readable or not.
SELECT event_ts, message FROM ${parsed_alarms}
