SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_lines,
       sum(price) AS gross_revenue,
       sum(freight_value) AS total_freight
FROM order_items JOIN market_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
