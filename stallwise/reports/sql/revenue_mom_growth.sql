WITH months AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, sum(price) AS monthly_revenue
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT *, round(10000 * (monthly_revenue - prev_revenue) / nullif(prev_revenue, 0)) / 100
           AS mom_growth_pct
FROM (SELECT *, lag(monthly_revenue) OVER (ORDER BY month NULLS FIRST) AS prev_revenue FROM months)
