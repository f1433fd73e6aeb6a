WITH methods AS (
    SELECT payment_type,
           count(DISTINCT order_id) AS total_orders,
           sum(payment_value) AS total_value,
           (round(100 * sum(payment_value) / count(payment_value)) / 100)::DECIMAL(18, 2)
               AS avg_payment_value
    FROM order_payments
    GROUP BY ALL
)
SELECT *, round(10000 * total_orders / nullif(sum(total_orders) OVER (), 0)) / 100 AS pct_of_orders
FROM methods
