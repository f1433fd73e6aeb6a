WITH goods AS (SELECT order_id, sum(price) AS amount FROM order_items GROUP BY ALL)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_people,
       sum(amount) AS gross_revenue,
       sum(amount) / count(*) AS revenue_per_order,
       avg(epoch_us(order_delivered_customer_date - order_purchase_timestamp)) / 864e8
           AS avg_delivery_days,
       count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date)
           AS late_orders
FROM market_orders JOIN goods USING (order_id) LEFT JOIN customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY ALL
