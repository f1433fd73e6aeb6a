WITH people AS (
    SELECT customer_unique_id,
           max(order_purchase_timestamp)::DATE AS last_day,
           count(DISTINCT order_id) AS total_orders,
           coalesce(sum(payment_value), 0) AS total_spent
    FROM market_orders JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
    WHERE order_status = 'delivered'
      AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_unique_id,
       (max(last_day) OVER () - last_day)::INTEGER AS recency_days,
       total_orders, total_spent,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER
           AS spend_score
FROM people
