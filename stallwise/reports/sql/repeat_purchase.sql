WITH people AS (
    SELECT customer_unique_id AS person, count(*) AS order_count
    FROM market_orders JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT order_count,
       count(person) AS num_customers,
       round(10000 * count(person) / sum(count(*)) OVER ()) / 100 AS pct_of_customers
FROM people
GROUP BY order_count
