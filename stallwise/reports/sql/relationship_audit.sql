WITH links (relationship, id, found) AS (
    SELECT 'order_to_customer', customer_id, customer_id IN (SELECT customer_id FROM customers)
    FROM market_orders
    UNION ALL
    SELECT 'customer_to_order', customer_id, customer_id IN (SELECT customer_id FROM market_orders)
    FROM customers
    UNION ALL
    SELECT 'item_to_order', order_id, order_id IN (SELECT order_id FROM market_orders)
    FROM order_items
    UNION ALL
    SELECT 'order_to_item', order_id, order_id IN (SELECT order_id FROM order_items)
    FROM market_orders
    UNION ALL
    SELECT 'payment_to_order', order_id, order_id IN (SELECT order_id FROM market_orders)
    FROM order_payments
    UNION ALL
    SELECT 'order_to_payment', order_id, order_id IN (SELECT order_id FROM order_payments)
    FROM market_orders
), audited AS (
    SELECT unnest(['order_to_customer', 'customer_to_order', 'item_to_order', 'order_to_item',
                   'payment_to_order', 'order_to_payment']) AS relationship
)
SELECT audited.relationship,
       count(links.relationship) AS source_rows,
       count(links.relationship) - count(id) AS null_key_rows,
       count(id) FILTER (found IS NOT TRUE) AS unmatched_rows,
       count(id) FILTER (found) AS matched_rows
FROM audited LEFT JOIN links ON links.relationship = audited.relationship
GROUP BY ALL
