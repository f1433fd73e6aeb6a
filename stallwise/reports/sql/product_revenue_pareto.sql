WITH products AS (
    SELECT product_id, sum(coalesce(price, 0)) AS revenue
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER best_first AS product_position,
       sum(revenue) OVER best_first AS cumulative_revenue,
       100 * sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM products
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
