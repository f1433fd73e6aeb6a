WITH lines AS (
    SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month
    FROM order_items JOIN market_orders USING (order_id) LEFT JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT CASE grouping(month, customer_state)
           WHEN 0 THEN 'month_state' WHEN 1 THEN 'month' WHEN 2 THEN 'state' ELSE 'total'
       END AS grain,
       month, customer_state,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       sum(price) AS total_revenue,
       sum(freight_value) AS total_freight
FROM lines
GROUP BY CUBE (month, customer_state)
