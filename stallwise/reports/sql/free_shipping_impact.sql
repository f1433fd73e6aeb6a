WITH sales AS (
    SELECT order_id, customer_state, sum(coalesce(price, 0)) AS goods,
           sum(coalesce(freight_value, 0)) AS freight
    FROM order_items JOIN market_orders USING (order_id) LEFT JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT customer_state,
       count(*) AS total_orders,
       count(*) FILTER (goods > 150) AS eligible_orders,
       sum(freight) AS total_freight,
       sum(if(goods > 150, freight, 0)) AS waived_freight,
       100 * waived_freight / nullif(sum(goods), 0) AS waived_pct_of_revenue
FROM sales
GROUP BY customer_state
