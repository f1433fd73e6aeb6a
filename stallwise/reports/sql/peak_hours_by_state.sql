WITH hours AS (
    SELECT customer_state,
           dayofweek(order_purchase_timestamp)::VARCHAR AS dow_num,
           hour(order_purchase_timestamp)::INTEGER AS clock_hour,
           count(*) AS placed
    FROM market_orders LEFT JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state, dow_num,
       sum(placed)::BIGINT AS total_orders,
       first(clock_hour ORDER BY placed DESC, clock_hour) AS peak_hour,
       max(placed) AS peak_orders,
       100 * sum(if(clock_hour BETWEEN 10 AND 20, placed, 0)) / sum(placed) AS daytime_pct
FROM hours
GROUP BY ALL
