WITH waits AS (
    SELECT customer_state,
           epoch_us(order_delivered_customer_date - order_purchase_timestamp) AS taken,
           epoch_us(order_estimated_delivery_date - order_purchase_timestamp) AS promised
    FROM market_orders LEFT JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND taken IS NOT NULL
)
SELECT customer_state,
       count(*) AS total_deliveries,
       round(sum(promised) / (count(promised) * 864e7)) / 10 AS avg_promised_days,
       round(10000 * count(*) FILTER (taken <= promised) / nullif(count(promised), 0)) / 100
           AS on_time_pct,
       ceil(list(taken ORDER BY taken)[(95 * count(*) + 99) // 100] / 864e8)::BIGINT
           AS days_to_promise
FROM waits
GROUP BY ALL
