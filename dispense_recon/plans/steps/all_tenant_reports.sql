-- The unstored report has the rows of the stored one.
SELECT * FROM ${flow_report}
