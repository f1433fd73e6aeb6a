WITH totals AS (
    SELECT order_id, sum(payment_value) AS total_payment FROM order_payments GROUP BY ALL
), with_bar AS (
    SELECT *, (SELECT quantile_cont(total_payment::DOUBLE, 0.9)::DECIMAL(38, 3) FROM totals) AS bar
    FROM totals
)
SELECT order_id, total_payment, customer_state, order_status, payment_type, payment_installments,
       bar::DOUBLE AS p90_value,
       row_number() OVER largest_first <= 20 AS in_top_20
FROM with_bar JOIN order_payments USING (order_id) JOIN market_orders USING (order_id)
     JOIN customers USING (customer_id)
WHERE payment_sequential = 1 AND total_payment >= bar
WINDOW largest_first AS (
    ORDER BY total_payment DESC, order_id, payment_type NULLS FIRST,
             payment_installments NULLS FIRST
)
