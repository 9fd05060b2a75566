-- The tenants that get reports.
SELECT * EXCLUDE (inactive, roster_state) FROM ${roster_load} WHERE roster_state = 'active'
