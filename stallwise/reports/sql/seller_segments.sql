WITH sellers AS (
    SELECT seller_id,
           count(DISTINCT order_id) AS total_orders,
           sum(price) AS total_revenue,
           (round(100 * sum(price) / count(price)) / 100)::DECIMAL(18, 2) AS avg_price
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT *,
       -- The segment names with their order and money thresholds; the first match counts.
       CASE WHEN total_orders >= 100 AND total_revenue >= 50000 THEN 'Top Seller'
            WHEN total_orders >= 50 OR total_revenue >= 10000 THEN 'Growing Seller'
            WHEN total_orders >= 10 THEN 'Active Seller'
            ELSE 'New / Inactive Seller'
       END AS seller_segment
FROM sellers
