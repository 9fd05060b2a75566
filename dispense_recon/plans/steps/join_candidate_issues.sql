-- Incidents with the open issues in their window.
SELECT * EXCLUDE (quantity, verdict, candidate_rank)
FROM ${match_evidence}
WHERE verdict <> 'cancellation'
