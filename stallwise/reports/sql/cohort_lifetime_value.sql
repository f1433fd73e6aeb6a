WITH purchases AS (
    SELECT order_id,
           customer_unique_id AS person,
           order_purchase_timestamp AS bought_at,
           date_trunc('month', min(bought_at) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM market_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
      AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL
), activity AS (
    SELECT cohort_month,
           date_diff('month', cohort_month, bought_at::DATE)::INTEGER AS month_number,
           cohort_size,
           coalesce(sum(payment_value), 0) AS revenue
    FROM purchases JOIN cohorts USING (cohort_month) LEFT JOIN order_payments USING (order_id)
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER so_far AS cumulative_revenue,
       sum(revenue) OVER so_far / cohort_size AS value_per_customer
FROM activity
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_number)
