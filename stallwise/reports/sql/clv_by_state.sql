SELECT customer_state,
       count(DISTINCT customer_unique_id) AS unique_customers,
       sum(payment_value) AS total_revenue,
       (round(100 * total_revenue / count(payment_value)) / 100)::DECIMAL(18, 2) AS avg_order_value,
       (round(100 * total_revenue / nullif(unique_customers, 0)) / 100)::DECIMAL(38, 2)
           AS clv_per_customer
FROM order_payments JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY customer_state
ORDER BY clv_per_customer DESC NULLS LAST, customer_state NULLS FIRST
LIMIT 10
