WITH bills AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS billed
    FROM order_items GROUP BY ALL
), receipts AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM order_payments GROUP BY ALL
)
SELECT *,
       paid - billed AS difference,
       CASE WHEN billed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payment'
            ELSE ['underpaid', 'matched', 'overpaid'][sign(paid - billed) + 2]
       END AS outcome
FROM bills FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL
