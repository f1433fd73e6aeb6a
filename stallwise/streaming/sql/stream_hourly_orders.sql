SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start, customer_state,
       count(*) AS total_orders
FROM market_orders LEFT JOIN customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
