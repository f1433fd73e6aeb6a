SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT order_id) AS total_orders,
       sum(price) AS monthly_revenue,
       (round(100 * sum(price) / count(price)) / 100)::DECIMAL(18, 2) AS avg_order_value
FROM order_items JOIN market_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
