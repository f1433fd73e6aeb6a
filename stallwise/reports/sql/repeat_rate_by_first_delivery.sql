WITH histories AS (
    SELECT *
    FROM market_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
      AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
), first_orders AS (
    SELECT DISTINCT ON (customer_unique_id) *
    FROM histories
    ORDER BY order_purchase_timestamp, order_id
), people AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS cohort_month,
           order_delivered_customer_date > order_estimated_delivery_date AS first_was_late,
           EXISTS (
               FROM histories AS later
               WHERE later.customer_unique_id = first_orders.customer_unique_id
                 AND later.order_purchase_timestamp > first_orders.order_purchase_timestamp
                 AND later.order_purchase_timestamp > first_orders.order_delivered_customer_date
           ) AS came_back
    FROM first_orders
    WHERE order_delivered_customer_date IS NOT NULL
)
SELECT cohort_month, first_was_late,
       count(*) AS total_customers,
       count(*) FILTER (came_back) AS repeat_customers,
       round(10000 * repeat_customers / total_customers) / 100 AS repeat_pct
FROM people
GROUP BY cohort_month, first_was_late
