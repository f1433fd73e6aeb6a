WITH months AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, sum(price) AS monthly_revenue
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT *, sum(monthly_revenue) OVER (ORDER BY month NULLS FIRST) AS running_total_revenue
FROM months
