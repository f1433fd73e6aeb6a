-- DuckDB cannot decompose text; `strip_accents` gives the same names for Latin letters.
WITH cities AS (
    SELECT customer_state,
           trim(regexp_replace(strip_accents(lower(customer_city)), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS city,
           count(*) AS total_orders,
           count(DISTINCT customer_unique_id) AS unique_customers
    FROM market_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT *, (row_number() OVER places)::INTEGER AS city_position
FROM cities
WHERE city <> ''
WINDOW places AS (PARTITION BY customer_state ORDER BY total_orders DESC, city)
QUALIFY city_position <= 10
