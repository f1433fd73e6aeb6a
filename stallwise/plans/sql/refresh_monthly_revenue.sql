WITH latest AS (
    SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, update_id DESC
), versions AS (
    SELECT *, false AS is_after FROM market_orders
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM market_orders ANTI JOIN latest USING (order_id)
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM latest
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT order_id) FILTER (is_after) AS total_orders,
       coalesce(sum(price) FILTER (is_after), 0) AS monthly_revenue,
       coalesce(sum(if(is_after, price, -price)), 0) AS revenue_change
FROM order_items JOIN versions USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
