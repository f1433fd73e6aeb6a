WITH sales AS (
    SELECT sum(price) AS goods, coalesce(sum(freight_value), 0) AS freight
    FROM order_items JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY order_id
)
SELECT threshold,
       count(*) FILTER (goods > threshold) AS eligible_orders,
       count(*) FILTER (goods BETWEEN 0.8 * threshold AND threshold) AS nearly_eligible_orders,
       sum(if(goods > threshold, freight, 0)) AS waived_freight,
       round(10000 * waived_freight / nullif(sum(goods), 0)) / 100 AS waived_pct_of_revenue
FROM (SELECT *, unnest([50, 100, 150, 200, 300, 500]) AS threshold FROM sales)
GROUP BY threshold
