WITH keys (table_name, complete, copies, variants) AS (
    SELECT 'customers', customer_id IS NOT NULL, count(*), count(DISTINCT whole)
    FROM customers whole GROUP BY customer_id
    UNION ALL
    SELECT 'market_orders', order_id IS NOT NULL, count(*), count(DISTINCT whole)
    FROM market_orders whole GROUP BY order_id
    UNION ALL
    SELECT 'order_items', order_id IS NOT NULL AND order_item_id IS NOT NULL, count(*),
           count(DISTINCT whole)
    FROM order_items whole GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'order_payments', order_id IS NOT NULL AND payment_sequential IS NOT NULL, count(*),
           count(DISTINCT whole)
    FROM order_payments whole GROUP BY order_id, payment_sequential
), audited AS (
    SELECT unnest(['customers', 'market_orders', 'order_items', 'order_payments']) AS table_name
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete AND copies > 1) AS duplicate_keys,
       coalesce(sum(copies - 1) FILTER (complete), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (complete AND variants > 1) AS conflicting_keys
FROM audited LEFT JOIN keys USING (table_name)
GROUP BY ALL
