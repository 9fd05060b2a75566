-- The tenants that get reports.
SELECT * FROM ${active_tenants}
