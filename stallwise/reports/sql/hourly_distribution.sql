SELECT printf('%02d', hour(order_purchase_timestamp)) AS hour_of_day, count(*) AS total_orders
FROM market_orders
GROUP BY ALL
