WITH sales AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, product_id,
           count(*) AS units, (100 * sum(price))::HUGEINT AS cents
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered' AND price IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY month) AS step FROM sales
), months AS (
    SELECT step, month, lag(month) OVER (ORDER BY step) AS prev_month
    FROM (SELECT DISTINCT step, month FROM numbered)
), compared AS (
    SELECT coalesce(later.step, earlier.step + 1) AS step,
           earlier.cents AS before, later.cents AS after,
           (later.units - earlier.units) * earlier.cents AS moved,
           sign(moved) * ((2 * abs(moved) + earlier.units) // (2 * earlier.units)) AS volume
    FROM numbered AS earlier FULL JOIN numbered AS later
      ON later.step = earlier.step + 1 AND later.product_id IS NOT DISTINCT FROM earlier.product_id
)
SELECT month, prev_month,
       0.01 * (sum(after) - sum(before)) AS revenue_change,
       0.01 * coalesce(sum(volume), 0) AS volume_effect,
       0.01 * coalesce(sum(after - before - volume), 0) AS price_effect,
       0.01 * coalesce(sum(after) FILTER (before IS NULL), 0) AS gained_revenue,
       0.01 * coalesce(sum(before) FILTER (after IS NULL), 0) AS lost_revenue
FROM compared JOIN months USING (step)
WHERE prev_month IS NOT NULL
GROUP BY ALL
