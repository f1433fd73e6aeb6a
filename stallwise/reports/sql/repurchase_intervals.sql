SELECT order_id, customer_unique_id,
       row_number() OVER history AS order_no,
       lead(order_id) OVER history AS next_order_id,
       epoch_us(lead(order_purchase_timestamp) OVER history - order_purchase_timestamp) / 864e8
           AS days_to_next
FROM market_orders JOIN customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
