-- Subjects and report names.
SELECT tenant_id, report_date, subject, report_name FROM ${notification_outbox}
