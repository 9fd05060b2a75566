-- Addresses as a list and as a header.
SELECT tenant_id, coalesce(string_split(emails, ','), []) AS recipients,
       coalesce(emails, '') AS to_header
FROM ${active_tenants}
