WITH sales AS (
    SELECT seller_id, date_trunc('month', order_purchase_timestamp) AS first_day,
           sum(coalesce(price, 0)) AS revenue
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND order_purchase_timestamp
        IS NOT NULL
    GROUP BY ALL
), month_before AS (
    SELECT seller_id, first_day + INTERVAL 1 MONTH AS first_day, revenue AS earlier FROM sales
)
SELECT seller_id, strftime(first_day, '%Y-%m') AS month, revenue,
       coalesce(earlier, 0) AS prev_revenue,
       100 * (revenue - earlier) / nullif(earlier, 0) AS growth_pct,
       sum(revenue) OVER (PARTITION BY seller_id ORDER BY first_day) AS running_revenue,
       rank() OVER (PARTITION BY first_day ORDER BY revenue DESC) AS month_rank
FROM sales LEFT JOIN month_before USING (seller_id, first_day)
