-- Keyless rows of the dispenser program.
SELECT event_ts, message FROM event_log WHERE log_key IS NULL AND program_name = 'dispenser'
