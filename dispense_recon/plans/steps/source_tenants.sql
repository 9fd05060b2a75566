-- The roster file gives back what was written to it.
SELECT * FROM tenants
