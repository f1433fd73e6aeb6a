WITH people AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY whole) > 1 THEN 'copy'
                WHEN count(DISTINCT whole) OVER (PARTITION BY customer_id) > 1
                    THEN 'conflict'
                ELSE 'kept'
           END AS outcome
    FROM customers AS whole
), sales AS (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY whole) > 1 THEN 'copy'
                WHEN count(DISTINCT whole) OVER (PARTITION BY order_id) > 1
                    THEN 'conflict'
                WHEN (customer_id IN (SELECT customer_id FROM people
                                   WHERE outcome = 'kept')) IS NOT TRUE THEN 'orphan'
                ELSE 'kept'
           END AS outcome
    FROM market_orders AS whole
), lines AS (
    SELECT *,
           CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY whole) > 1 THEN 'copy'
                WHEN count(DISTINCT whole) OVER (PARTITION BY order_id, order_item_id) > 1
                    THEN 'conflict'
                WHEN (order_id IN (SELECT order_id FROM sales
                                   WHERE outcome = 'kept')) IS NOT TRUE THEN 'orphan'
                ELSE 'kept'
           END AS outcome
    FROM order_items AS whole
), payments AS (
    SELECT *,
           CASE WHEN order_id IS NULL OR payment_sequential IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY whole) > 1 THEN 'copy'
                WHEN count(DISTINCT whole) OVER (PARTITION BY order_id, payment_sequential) > 1
                    THEN 'conflict'
                WHEN (order_id IN (SELECT order_id FROM sales
                                   WHERE outcome = 'kept')) IS NOT TRUE THEN 'orphan'
                ELSE 'kept'
           END AS outcome
    FROM order_payments AS whole
)
SELECT table_name, outcome, count(*) AS row_count, sum(money) AS amount
FROM (
    SELECT 'order_items' AS table_name, outcome, price AS money FROM lines
    UNION ALL SELECT 'order_payments', outcome, payment_value FROM payments
    UNION ALL SELECT 'market_orders', outcome, NULL FROM sales
    UNION ALL SELECT 'customers', outcome, NULL FROM people
)
GROUP BY ALL
