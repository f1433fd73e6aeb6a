WITH paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS total_payment
    FROM order_payments
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, order_status, coalesce(payments, 0) AS payment_count, total_payment,
       CASE WHEN market_orders.order_id IS NULL THEN 'unknown_order'
            WHEN payments IS NULL THEN 'unpaid'
            ELSE 'matched'
       END AS match_state
FROM market_orders FULL JOIN paid USING (order_id)
