WITH sizes AS (
    SELECT count(*) AS item_count FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT item_count,
       count(*) AS total_orders,
       round(10000 * total_orders / (SELECT count(*) FROM sizes)) / 100 AS pct_of_orders
FROM sizes
GROUP BY item_count
