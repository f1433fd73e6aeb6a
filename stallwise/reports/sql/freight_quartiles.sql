WITH products AS (
    SELECT product_id,
           count(order_id) AS times_ordered,
           (round(100 * sum(price) / count(price)) / 100)::DECIMAL(18, 2) AS avg_price,
           (round(100 * sum(freight_value) / count(freight_value)) / 100)::DECIMAL(18, 2)
               AS avg_freight,
           (100 * avg(freight_value / price) FILTER (price <> 0))::DECIMAL(38, 9) AS ratio
    FROM order_items
    GROUP BY ALL
)
SELECT * EXCLUDE (ratio),
       round(ratio, 2)::DOUBLE AS freight_to_price_pct,
       (ntile(4) OVER (ORDER BY ratio NULLS LAST, product_id NULLS FIRST))::INTEGER
           AS freight_quartile,
       row_number() OVER (ORDER BY round(ratio, 2) DESC NULLS LAST, product_id NULLS FIRST) <= 20
           AS in_top_20
FROM products
WHERE times_ordered >= 5
