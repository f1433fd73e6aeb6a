WITH totals AS (
    SELECT order_id, sum(payment_value) AS total_payment FROM order_payments GROUP BY ALL
), with_bar AS (
    SELECT *,
           (SELECT list(total_payment ORDER BY total_payment NULLS FIRST)[9 * count(*) // 10 + 1]
               FROM totals)
               AS p90_value
    FROM totals
)
SELECT order_id, total_payment, customer_state, order_status, payment_type, payment_installments,
       p90_value
FROM with_bar JOIN order_payments USING (order_id) JOIN market_orders USING (order_id)
     JOIN customers USING (customer_id)
WHERE payment_sequential = 1 AND total_payment >= p90_value
ORDER BY total_payment DESC, order_id, payment_type NULLS FIRST, payment_installments NULLS FIRST
LIMIT 20
