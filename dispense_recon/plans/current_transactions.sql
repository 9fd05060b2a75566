-- The latest version of every transaction.
SELECT *
FROM crib_transactions
QUALIFY row_number() OVER (PARTITION BY trans_number ORDER BY received_ts DESC) = 1
