WITH lines AS (
    SELECT *, order_status = 'delivered' AS delivered
    FROM order_items JOIN market_orders USING (order_id) LEFT JOIN customers USING (customer_id)
    WHERE seller_id IS NOT NULL
), regulars AS (
    SELECT seller_id, customer_unique_id, customer_unique_id AS regular
    FROM lines
    GROUP BY ALL
    HAVING count(DISTINCT order_id) >= 2
)
SELECT seller_id,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
       count(DISTINCT order_id) FILTER (delivered) AS delivered_orders,
       coalesce(sum(price) FILTER (delivered), 0) AS delivered_revenue,
       count(DISTINCT order_id) FILTER (order_delivered_carrier_date > shipping_limit_date)
           AS missed_shipping_orders,
       count(DISTINCT order_id)
           FILTER (delivered AND order_delivered_customer_date > order_estimated_delivery_date)
               AS late_orders,
       count(DISTINCT regular) AS repeat_buyers
FROM lines LEFT JOIN regulars USING (seller_id, customer_unique_id)
GROUP BY ALL
