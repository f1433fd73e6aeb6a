SELECT (round(100 * sum(price) / count(price)) / 100)::DECIMAL(18, 2) AS avg_product_price,
       (round(100 * sum(freight_value) / count(freight_value)) / 100)::DECIMAL(18, 2)
           AS avg_freight_value,
       round(1000000 * sum(freight_value) * count(price)
             / nullif(100 * sum(price) * count(freight_value), 0)) / 100 AS freight_pct_of_price
FROM order_items JOIN market_orders USING (order_id)
WHERE order_status = 'delivered'
