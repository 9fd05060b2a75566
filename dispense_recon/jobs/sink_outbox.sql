-- One mail per run and active tenant.
WITH totals AS ${scheduled_report_run}
SELECT run_id, tenant_id, report_date, recipients, to_header, subject, html_body, report_name
FROM ${mails_for_totals}
