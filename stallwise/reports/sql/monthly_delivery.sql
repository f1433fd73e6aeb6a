WITH waits AS (
    SELECT *,
           epoch_us(order_delivered_customer_date - order_purchase_timestamp) AS micros,
           order_delivered_customer_date > order_estimated_delivery_date AS overdue
    FROM market_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*) AS total_orders,
       round(sum(micros) / (count(micros) * 864e7)) / 10 AS avg_delivery_days,
       round(10000 * count(*) FILTER (overdue) / count(*)) / 100 AS late_pct
FROM waits
GROUP BY ALL
