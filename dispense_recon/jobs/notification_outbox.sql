-- One mail per active tenant and scheduled day.
WITH totals AS (
    SELECT * FROM ${outcome_totals} WHERE report_date IN (SELECT report_date FROM ${scheduled_runs})
)
SELECT tenant_id, report_date, recipients, to_header, subject, html_body, report_name
FROM ${mails_for_totals}
