WITH waits AS (
    SELECT *,
           epoch_us(order_delivered_customer_date - order_purchase_timestamp) AS micros,
           order_delivered_customer_date > order_estimated_delivery_date AS overdue
    FROM market_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT customer_state,
       count(*) AS total_deliveries,
       count(*) FILTER (NOT overdue) AS on_time,
       count(*) FILTER (overdue) AS late,
       round(10000 * late / total_deliveries) / 100 AS late_pct,
       round(sum(micros) / (count(micros) * 864e7)) / 10 AS avg_delivery_days
FROM waits JOIN customers USING (customer_id)
GROUP BY customer_state
ORDER BY late_pct DESC, customer_state NULLS FIRST
LIMIT 10
