-- The unreadable alarms.
SELECT event_ts, message, received_ts, reason FROM ${parsed_alarms} WHERE reason IS NOT NULL
