-- Items that share at least five baskets.
WITH contents AS (
    SELECT DISTINCT employee_id, trans_date, item FROM ${dated_ledger} WHERE is_open_issue
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM contents
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (employee_id, trans_date)) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b USING (employee_id, trans_date)
WHERE a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 5
