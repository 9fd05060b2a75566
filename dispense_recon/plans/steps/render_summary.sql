-- The daily template filled with all totals.
WITH totals AS ${outcome_totals}
SELECT tenant_id, report_date, html_body FROM ${mails_for_totals}
