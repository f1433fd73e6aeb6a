WITH purchases AS (
    SELECT customer_unique_id AS person,
           strftime(order_purchase_timestamp, '%Y-%m') AS month,
           coalesce(payment_value, 0) AS paid
    FROM market_orders JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
    WHERE order_status = 'delivered' AND person IS NOT NULL AND month IS NOT NULL
)
SELECT month,
       count(DISTINCT person) FILTER (is_new) AS new_customers,
       count(DISTINCT person) FILTER (NOT is_new) AS returning_customers,
       sum(if(is_new, paid, 0)) AS new_revenue,
       sum(if(is_new, 0, paid)) AS returning_revenue,
       round(10000 * returning_revenue / nullif(sum(paid), 0)) / 100 AS returning_pct
FROM (SELECT *, month = min(month) OVER (PARTITION BY person) AS is_new FROM purchases)
GROUP BY month
