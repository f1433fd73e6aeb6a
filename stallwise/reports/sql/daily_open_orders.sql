WITH spans AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS opens,
           order_delivered_customer_date::DATE AS closes
    FROM market_orders LEFT JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
      AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
      AND (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
), moves AS (
    SELECT customer_state, opens AS backlog_date, 1 AS step FROM spans
    UNION ALL
    SELECT customer_state, closes, -1 FROM spans WHERE closes IS NOT NULL
)
SELECT customer_state, backlog_date,
       count(*) FILTER (step = 1) AS opened_orders,
       count(*) FILTER (step = -1) AS closed_orders,
       (sum(sum(step)) OVER (PARTITION BY customer_state ORDER BY backlog_date))::BIGINT
           AS open_orders
FROM moves
GROUP BY customer_state, backlog_date
