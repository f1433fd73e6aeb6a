WITH sales AS (
    SELECT customer_state, seller_id, sum(price) AS revenue
    FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_state IN ('SP', 'RJ', 'MG')
    GROUP BY ALL
)
SELECT *, rank() OVER by_revenue AS state_rank
FROM sales
WINDOW by_revenue AS (PARTITION BY customer_state ORDER BY revenue DESC NULLS LAST)
ORDER BY customer_state, state_rank, seller_id NULLS FIRST
LIMIT 30
