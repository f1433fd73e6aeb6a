WITH sales AS (
    SELECT customer_state, seller_id, sum(price) AS revenue
    FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_state IN ('SP', 'RJ', 'MG')
    GROUP BY ALL
)
SELECT *,
       rank() OVER (in_state ORDER BY revenue DESC NULLS LAST) AS state_rank,
       round(10000 * revenue / nullif(sum(revenue) OVER in_state, 0)) / 100
           AS state_revenue_share_pct
FROM sales
WINDOW in_state AS (PARTITION BY customer_state)
ORDER BY customer_state, state_rank, seller_id NULLS FIRST
LIMIT 30
