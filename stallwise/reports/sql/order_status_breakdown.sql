SELECT *, round(10000 * order_count / sum(order_count) OVER ()) / 100 AS pct_of_total
FROM (SELECT order_status, count(*) AS order_count FROM market_orders GROUP BY ALL)
