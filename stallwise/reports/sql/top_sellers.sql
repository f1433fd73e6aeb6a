SELECT seller_id,
       count(DISTINCT order_id) AS total_orders,
       count(order_item_id) AS total_items_sold,
       sum(price) AS total_revenue,
       (round(100 * sum(price) / count(price)) / 100)::DECIMAL(18, 2) AS avg_item_price,
       sum(freight_value) AS total_freight_charged
FROM order_items JOIN market_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, seller_id NULLS FIRST
LIMIT 10
