-- The incidents of each tenant.
SELECT DISTINCT * EXCLUDE (event_ts) FROM ${join_tenant_scope}
