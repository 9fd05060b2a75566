-- Incidents with their cancellations.
SELECT * EXCLUDE (quantity, verdict, candidate_rank)
FROM ${match_evidence}
WHERE verdict = 'cancellation'
