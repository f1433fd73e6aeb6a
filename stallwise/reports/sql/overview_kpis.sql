SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT seller_id) AS total_sellers,
       count(DISTINCT product_id) AS total_products,
       sum(price) AS total_revenue,
       sum(freight_value) AS total_freight,
       (round(100 * total_revenue / count(price)) / 100)::DECIMAL(18, 2) AS avg_product_price,
       (round(100 * total_freight / count(freight_value)) / 100)::DECIMAL(18, 2)
           AS avg_freight_value
FROM order_items JOIN market_orders USING (order_id)
WHERE order_status = 'delivered'
