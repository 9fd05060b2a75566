-- The report with each row's units.
SELECT *, coalesce(abs(CAST(quantity AS BIGINT)), 0) AS units FROM ${flow_report}
