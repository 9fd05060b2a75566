-- In the end the live counts are those over the whole log.
SELECT * EXCLUDE (crib) FROM ${tenant_incidents}
