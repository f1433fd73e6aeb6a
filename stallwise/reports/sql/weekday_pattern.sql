WITH weekdays AS (
    SELECT dayname(order_purchase_timestamp) AS day_of_week,
           dayofweek(order_purchase_timestamp)::VARCHAR AS dow_num,
           count(*) AS total_orders
    FROM market_orders
    GROUP BY ALL
)
SELECT *, round(10000 * total_orders / sum(total_orders) OVER ()) / 100 AS pct FROM weekdays
