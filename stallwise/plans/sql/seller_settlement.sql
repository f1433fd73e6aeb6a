WITH claims AS (
    SELECT order_id, seller_id,
           (100 * sum(coalesce(price, 0) + coalesce(freight_value, 0)))::HUGEINT AS claim
    FROM order_items
    GROUP BY ALL
    HAVING claim > 0
), payments AS (
    SELECT order_id, (100 * sum(payment_value))::HUGEINT AS cents FROM order_payments GROUP BY ALL
), shares AS (
    SELECT *, coalesce(cents * claim // sum(claim) OVER (PARTITION BY order_id), 0) AS share
    FROM market_orders LEFT JOIN claims USING (order_id) LEFT JOIN payments USING (order_id)
    WHERE order_status = 'delivered'
), settled AS (
    SELECT *,
           coalesce(cents, 0) - sum(share) OVER (PARTITION BY order_id) AS odd_cents,
           row_number() OVER (PARTITION BY order_id ORDER BY claim DESC, seller_id NULLS FIRST)
               AS place
    FROM shares
)
SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*) AS total_orders,
       0.01 * coalesce(sum(claim), 0) AS billed,
       0.01 * sum(share + if(place = 1, odd_cents, 0)) AS allocated
FROM settled
GROUP BY ALL
