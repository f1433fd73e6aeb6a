WITH waits AS (
    SELECT *,
           epoch_us(order_delivered_customer_date - order_purchase_timestamp) AS micros,
           order_delivered_customer_date > order_estimated_delivery_date AS overdue
    FROM market_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT round(sum(micros) / (count(*) * 864e7)) / 10 AS avg_delivery_days,
       round(quantile_cont(micros, 0.5) / 864e7) / 10 AS median_delivery_days,
       round(round(quantile_cont(micros, 0.9), 1) / 864e7) / 10 AS p90_delivery_days,
       count(*) FILTER (overdue) AS late_deliveries,
       count(*) AS total_delivered,
       round(10000 * late_deliveries / nullif(total_delivered, 0)) / 100 AS late_delivery_pct
FROM waits
WHERE micros IS NOT NULL
