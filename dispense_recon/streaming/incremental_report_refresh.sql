-- In the end the live report is the report over all rows.
SELECT * FROM ${flow_report}
