-- Each pending no-drop that no cancellation names: once, reversed, with the keys as booked.
SELECT t.trans_number AS related_key, t.crib, t.crib_bin, t.item, t.issued_to,
       -t.quantity AS quantity, 'CANCL' AS trans_type, min(p.report_date) AS listed_on
FROM ${pending_no_drops} AS p
JOIN ${current_transactions} AS t ON t.trans_number = p.trans_number
ANTI JOIN ${current_transactions} AS c ON c.related_key = t.trans_number AND c.trans_type = 'CANCL'
WHERE t.quantity NOT IN (0, -2147483648)
GROUP BY ALL
