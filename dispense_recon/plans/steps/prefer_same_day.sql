-- The ranked candidates of each incident.
SELECT * EXCLUDE (quantity, verdict) FROM ${match_evidence} WHERE verdict IN ('chosen', 'spare')
