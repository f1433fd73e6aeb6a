WITH days AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date, sum(coalesce(price, 0)) AS revenue
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *,
           (SELECT coalesce(sum(earlier.revenue), 0)
            FROM days earlier
            WHERE days.purchase_date - earlier.purchase_date BETWEEN 1 AND 28) AS four_weeks
    FROM days
)
SELECT purchase_date, revenue,
       four_weeks / 28 AS baseline_revenue,
       four_weeks > 0 AND 56 * revenue >= 3 * four_weeks AS is_surge
FROM compared
