WITH cells AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, customer_state,
           count(*) AS total_orders
    FROM market_orders LEFT JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER places)::INTEGER AS state_position,
       100 * total_orders / sum(total_orders) OVER (PARTITION BY month) AS share_pct,
       100 * sum(total_orders) OVER places / sum(total_orders) OVER (PARTITION BY month)
           AS cumulative_pct
FROM cells
WINDOW places AS (PARTITION BY month ORDER BY total_orders DESC, customer_state NULLS FIRST)
