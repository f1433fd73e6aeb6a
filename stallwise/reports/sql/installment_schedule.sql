WITH plans AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS bought_in,
           (payment_value::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           if(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS parts
    FROM order_payments JOIN market_orders USING (order_id)
    WHERE payment_type = 'credit_card' AND payment_value IS NOT NULL
      AND order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT strftime(bought_in + to_months(part::INTEGER), '%Y-%m') AS due_month,
       count(*) AS installments_due,
       (sum(cents // parts + if(part = 1, cents % parts, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2)
           AS amount_due
FROM (SELECT *, unnest(generate_series(1, parts)) AS part FROM plans)
GROUP BY ALL
