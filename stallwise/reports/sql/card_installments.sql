WITH cards AS (SELECT * FROM order_payments WHERE payment_type = 'credit_card')
SELECT payment_installments,
       count(*) AS num_transactions,
       sum(payment_value) AS total_value,
       round(10000 * num_transactions / (SELECT count(*) FROM cards)) / 100 AS pct
FROM cards
GROUP BY payment_installments
