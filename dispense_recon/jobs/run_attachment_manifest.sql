-- What each mail's file must hold, without writing any.
WITH totals AS ${scheduled_report_run}
SELECT run_id, tenant_id, report_date, to_header, subject, report_name || '.csv' AS file_name,
       format('runs/files/run_id={}/report_date={}/tenant_id={}/{}.csv',
              run_id, report_date, tenant_id, report_name) AS file_path,
       report_rows,
       delivered_qty + no_drop_qty + cancelled_no_drop_qty + cancelled_other_qty AS total_qty
FROM ${mails_for_totals}
