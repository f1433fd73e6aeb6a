WITH months AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, sum(price) AS monthly_revenue
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT *,
       (round(100 * sum(monthly_revenue) OVER recent / count(monthly_revenue) OVER recent) / 100)
           ::DECIMAL(38, 2) AS moving_avg_3m
FROM months
WINDOW recent AS (ORDER BY month NULLS FIRST ROWS 2 PRECEDING)
