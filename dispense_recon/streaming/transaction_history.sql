-- Each different version with its period and the columns in which it differs from the one before.
SELECT trans_number, row_number() OVER versions AS version_seq,
       received_ts AS valid_from, lead(received_ts) OVER versions AS valid_to,
       crib, crib_bin, item, issued_to, trans_ts, quantity, trans_type, status, bin_qty, related_key,
       [name FOR name IN [
           CASE WHEN crib IS DISTINCT FROM lag(crib) OVER versions THEN 'crib' END,
           CASE WHEN crib_bin IS DISTINCT FROM lag(crib_bin) OVER versions THEN 'crib_bin' END,
           CASE WHEN item IS DISTINCT FROM lag(item) OVER versions THEN 'item' END,
           CASE WHEN issued_to IS DISTINCT FROM lag(issued_to) OVER versions THEN 'issued_to' END,
           CASE WHEN trans_ts IS DISTINCT FROM lag(trans_ts) OVER versions THEN 'trans_ts' END,
           CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER versions THEN 'quantity' END,
           CASE WHEN trans_type IS DISTINCT FROM lag(trans_type) OVER versions THEN 'trans_type' END,
           CASE WHEN status IS DISTINCT FROM lag(status) OVER versions THEN 'status' END,
           CASE WHEN bin_qty IS DISTINCT FROM lag(bin_qty) OVER versions THEN 'bin_qty' END,
           CASE WHEN related_key IS DISTINCT FROM lag(related_key) OVER versions THEN 'related_key' END
       ] IF name IS NOT NULL AND version_seq > 1] AS changed_columns
FROM (SELECT DISTINCT * FROM crib_transactions)
WINDOW versions AS (PARTITION BY trans_number ORDER BY received_ts)
