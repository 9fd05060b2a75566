-- Time and message of the log.
SELECT event_ts, message FROM event_log
