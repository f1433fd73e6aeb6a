WITH lines AS (
    SELECT *,
           epoch_us(order_delivered_customer_date - order_purchase_timestamp) AS micros,
           order_delivered_customer_date > order_estimated_delivery_date AS overdue
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(price) AS gross_revenue,
       sum(freight_value) AS total_freight,
       (round(100 * sum(price) / count(price)) / 100)::DECIMAL(18, 2) AS avg_order_value,
       round(sum(micros) / (count(micros) * 864e7)) / 10 AS avg_delivery_days,
       count(*) FILTER (overdue) AS late_orders
FROM lines
GROUP BY ALL
