-- The crib numbers of the active tenants.
SELECT tenant_id, crib FROM ${tenant_crib_scope}
