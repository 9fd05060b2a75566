-- Report rows with their line in the file.
SELECT tenant_id, report_date, trans_number, trans_ts, outcome, line_number AS position
FROM ${report_file_export}
