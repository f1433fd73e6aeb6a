WITH sales AS (
    SELECT customer_state, seller_id, sum(coalesce(price, 0)) AS revenue
    FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT *, (dense_rank() OVER (PARTITION BY customer_state ORDER BY revenue DESC))::INTEGER
               AS revenue_rank
    FROM sales
    QUALIFY revenue_rank <= 10
)
SELECT *,
       revenue - (SELECT max(sales.revenue)
                  FROM sales
                  WHERE sales.customer_state = leaders.customer_state
                      AND sales.revenue < leaders.revenue)
           AS lead_over_next
FROM leaders
