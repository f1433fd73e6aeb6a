WITH purchases AS (
    SELECT customer_unique_id AS person,
           order_purchase_timestamp AS bought_at,
           date_trunc('month', min(bought_at) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM market_orders JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL
), activity AS (
    SELECT cohort_month,
           date_diff('month', cohort_month, bought_at::DATE)::INTEGER AS month_number,
           count(DISTINCT person) AS active_customers
    FROM purchases
    GROUP BY ALL
)
SELECT *, round(10000 * active_customers / cohort_size) / 100 AS retention_rate_pct
FROM activity JOIN cohorts USING (cohort_month)
WHERE month_number <= 5
