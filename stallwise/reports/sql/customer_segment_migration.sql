WITH standings AS (
    SELECT customer_unique_id, customer_state, day,
           count(DISTINCT order_id) AS orders, coalesce(sum(payment_value), 0) AS spend
    FROM order_payments JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
         JOIN (VALUES (DATE '2024-03-01'), (DATE '2025-03-01')) AS days (day)
           ON order_purchase_timestamp < day
    WHERE order_status = 'delivered'
    GROUP BY ALL
), segments AS (
    SELECT *,
           CASE WHEN orders >= 3 AND spend >= 500 THEN 'VIP'
                WHEN orders >= 2 OR spend >= 200 THEN 'Loyal'
                WHEN spend >= 100 THEN 'Promising'
                ELSE 'One-Time Buyer'
           END AS segment
    FROM standings
), moves AS (
    SELECT coalesce(max(segment) FILTER (day = '2024-03-01'), 'New') AS from_segment,
           max(segment) FILTER (day = '2025-03-01') AS to_segment
    FROM segments
    GROUP BY customer_unique_id, customer_state
)
SELECT from_segment, to_segment,
       count(*) AS num_customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS pct_of_from_segment
FROM moves
GROUP BY from_segment, to_segment
