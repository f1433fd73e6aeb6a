-- Brute force, for small tables only.
WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), links AS (
    SELECT own.product_id, other.product_id AS partner_id, own.holders,
           other.holders AS partner_holders,
           count(*) AS shared_orders
    FROM baskets own JOIN baskets other USING (order_id)
    WHERE own.product_id <> other.product_id
    GROUP BY ALL
)
SELECT product_id, partner_id,
       (row_number() OVER places)::INTEGER AS partner_position,
       shared_orders,
       shared_orders / holders AS confidence,
       confidence / (partner_holders / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM links
WHERE shared_orders >= 2
WINDOW places AS (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id)
QUALIFY partner_position <= 5
