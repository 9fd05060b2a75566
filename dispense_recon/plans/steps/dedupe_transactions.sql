-- The versions that no later one supersedes.
SELECT DISTINCT t.*
FROM crib_transactions AS t
ANTI JOIN crib_transactions AS later
    ON later.trans_number = t.trans_number AND later.received_ts > t.received_ts
