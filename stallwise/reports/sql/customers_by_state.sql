WITH delivered AS (SELECT * FROM market_orders WHERE order_status = 'delivered'), states AS (
    SELECT customer_state,
           count(DISTINCT customer_unique_id) AS unique_customers,
           count(DISTINCT order_id) AS total_orders,
           sum(price) AS total_revenue
    FROM order_items JOIN delivered USING (order_id) JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, round(10000 * total_orders / (SELECT count(*) FROM delivered)) / 100 AS pct_of_orders
FROM states
ORDER BY total_orders DESC, customer_state NULLS FIRST
LIMIT 10
