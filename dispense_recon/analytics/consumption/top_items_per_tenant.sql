-- Each tenant's ten items with the most delivered units.
WITH items AS (
    SELECT tenant_id, item, CAST(sum(units) AS BIGINT) AS delivered_qty
    FROM ${report_units}
    WHERE outcome = 'ENTREGUE'
    GROUP BY ALL
    HAVING delivered_qty > 0
)
SELECT tenant_id, CAST(row_number() OVER ranking AS INTEGER) AS item_rank, item, delivered_qty,
       delivered_qty / sum(delivered_qty) OVER tenant AS item_share,
       sum(delivered_qty) OVER ranking / sum(delivered_qty) OVER tenant AS cumulative_share
FROM items
WINDOW tenant AS (PARTITION BY tenant_id),
       ranking AS (PARTITION BY tenant_id ORDER BY delivered_qty DESC, item)
QUALIFY item_rank <= 10
