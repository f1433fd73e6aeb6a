WITH people AS (
    SELECT customer_unique_id, customer_state,
           count(DISTINCT order_id) AS total_orders,
           sum(payment_value) AS total_spent,
           max(order_purchase_timestamp) AS last_purchase
    FROM order_payments JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT *,
       -- The segment names with their order and money thresholds; the first match counts.
       CASE WHEN total_orders >= 3 AND total_spent >= 500 THEN 'VIP'
            WHEN total_orders >= 2 OR total_spent >= 200 THEN 'Loyal'
            WHEN total_spent >= 100 THEN 'Promising'
            ELSE 'One-Time Buyer'
       END AS customer_segment
FROM people
