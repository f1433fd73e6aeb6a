WITH lines AS (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
           sum(price) AS item_revenue, sum(freight_value) AS total_freight
    FROM order_items
    GROUP BY ALL
), paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS total_payment
    FROM order_payments GROUP BY ALL
)
SELECT order_id, order_status, customer_unique_id, customer_state,
       strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       coalesce(items, 0) AS item_count, coalesce(sellers, 0) AS seller_count, item_revenue,
       total_freight,
       coalesce(payments, 0) AS payment_count, total_payment,
       epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 864e8 AS delivery_days,
       order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM market_orders LEFT JOIN customers USING (customer_id)
     LEFT JOIN lines USING (order_id) LEFT JOIN paid USING (order_id)
